"""Job discovery. A job is a public function whose first parameters are `(spark, data_dir)`."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from importlib import resources
from types import ModuleType

from pyspark.sql import DataFrame

from tillwatch import plans, streaming
from tillwatch.streaming.runs import StreamRun

Job = Callable[..., DataFrame]

# The as-of date that the `.sql` files use in place of the current time.
SQL_AS_OF = "2024-01-01"


def all_jobs() -> dict[str, Job]:
    """Return all batch and streaming jobs, keyed by name and ordered by module."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            jobs |= get_module_jobs(importlib.import_module(module_info.name))
    return jobs


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the jobs defined in a module, keyed by name."""
    candidates = (
        (name, value) for name, value in vars(module).items() if _is_job(value)
    )
    return {name: job for name, job in candidates if job.__module__ == module.__name__}


def summary(job: Job) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(job).splitlines()[0]


def get_default_parameters(job: Job) -> dict[str, object]:
    """Return a job's parameter defaults, including those of `StreamRun` for streaming jobs."""
    parameters = list(inspect.signature(job).parameters.values())
    if job.__module__.startswith(streaming.__name__):
        parameters += inspect.signature(StreamRun).parameters.values()
    return {
        param.name: param.default
        for param in parameters
        if param.default is not param.empty
    }


def equivalent_sql(job: Job) -> str | None:
    """Return the job's DuckDB equivalent, if any, at `SQL_AS_OF` with its other defaults."""
    sql_file = resources.files(job.__module__) / f"{job.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None


def _is_job(value: object) -> bool:
    return (
        inspect.isfunction(value)
        and not value.__name__.startswith("_")
        and list(inspect.signature(value).parameters)[:2] == ["spark", "data_dir"]
    )
