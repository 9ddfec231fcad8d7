"""Command-line interface for running jobs and SQL queries and maintaining stored tables."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException

from tillwatch.catalog import register_catalog
from tillwatch.jobs import Job, all_jobs, get_default_parameters, summary
from tillwatch.session import build_session
from tillwatch.sources.scratch import scratch_scope
from tillwatch.sources.space import get_storage_stats
from tillwatch.sources.stored import Table, Warehouse


class _UsageError(Exception):
    """Invalid command-line arguments, reported without a traceback."""


def _list(options: argparse.Namespace) -> None:
    """list all jobs with a short description"""
    for name, job in all_jobs().items():
        print(f"{name:30} {summary(job)}")


def _describe(options: argparse.Namespace) -> None:
    """show a job's description and parameters"""
    job = _get_job(options)
    print(inspect.getdoc(job), end="\n\n")
    for name, value in get_default_parameters(job).items():
        if name != "out_dir":
            print(f"--set {name}={json.dumps(value, default=float)}")


def _run(options: argparse.Namespace) -> None:
    """run a job"""
    job = _get_job(options)
    parameters = dict(options.parameters)
    if unknown := sorted(parameters.keys() - get_default_parameters(job).keys()):
        raise _UsageError(f"{options.job}: unexpected keyword argument {unknown[0]!r}")
    if "out_dir" in get_default_parameters(job):
        parameters["out_dir"] = options.out
    spark = build_session(options.master)
    with scratch_scope(spark):
        result = job(spark, options.data, **parameters)
        if options.out is not None:
            table = Warehouse(spark, options.out).table(f"{options.job}_result")
            table.replace(result)
            print("The result is in", *table.folders())
            result = table.read_in_order()
        result.show(options.show, truncate=60)


def _sql(options: argparse.Namespace) -> None:
    """run Spark SQL against the input tables, stored tables and registered SQL functions"""
    spark = build_session(options.master)
    register_catalog(spark, options.data, options.out)
    for statement in options.statements:
        try:
            result = spark.sql(statement)
        except AnalysisException as error:
            raise _UsageError(error.getMessage()) from error
        if result.columns:
            result.show(options.show, truncate=60)


def _tables(options: argparse.Namespace) -> None:
    """list the stored tables with their row count, file count and size in bytes"""
    warehouse = Warehouse(build_session(options.master), options.out)
    folders = {name: table.folders() for name, table in warehouse.tables().items()}
    if not folders:
        raise _UsageError(f"there are no tables in {options.out}")
    get_storage_stats(warehouse.spark, folders).orderBy("table_name").show(
        len(folders), truncate=False
    )


def _compact(options: argparse.Namespace) -> None:
    """compact the small files left in a table by repeated appends"""
    table = _get_table(options)
    table.compact()
    _print_unused_folders(table)


def _drop(options: argparse.Namespace) -> None:
    """drop a stored table, such as a columnar copy"""
    table = _get_table(options)
    table.drop()
    _print_unused_folders(table)


def _get_job(options: argparse.Namespace) -> Job:
    jobs = all_jobs()
    if options.job not in jobs:
        raise _UsageError(
            f"there is no job {options.job!r}; `tillwatch list` names them all"
        )
    return jobs[options.job]


def _get_table(options: argparse.Namespace) -> Table:
    tables = Warehouse(build_session(options.master), options.out).tables()
    if options.table not in tables:
        raise _UsageError(f"there is no table {options.table!r} in {options.out}")
    return tables[options.table]


def _print_unused_folders(table: Table) -> None:
    for name in table.unused_folders():
        print(f"No longer in use: {table.path}/{name}")


def _parse_parameter(text: str) -> tuple[str, object]:
    """Parse `name=value`, decoding the value as JSON and falling back to a plain string."""
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def add_parameter_option(parser: argparse.ArgumentParser) -> None:
    """Add a repeatable `--set NAME=VALUE` option that appends pairs to `parameters`."""
    parser.add_argument(
        "--set",
        type=_parse_parameter,
        action="append",
        default=[],
        dest="parameters",
        metavar="NAME=VALUE",
        help="a parameter of the job, as JSON or plain text",
    )


def _build_parser() -> argparse.ArgumentParser:
    session_parser = argparse.ArgumentParser(add_help=False)
    session_parser.add_argument(
        "--master", help="a Spark master, unless spark-submit names one"
    )
    query_parser = argparse.ArgumentParser(add_help=False, parents=[session_parser])
    query_parser.add_argument(
        "--data", required=True, help="the folder of the input tables"
    )
    query_parser.add_argument(
        "--out", help="the folder of the stored tables and results"
    )
    query_parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )
    maintenance_parser = argparse.ArgumentParser(
        add_help=False, parents=[session_parser]
    )
    maintenance_parser.add_argument(
        "--out", required=True, help="the folder of the stored tables"
    )

    parser = argparse.ArgumentParser(prog="tillwatch", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, action: Callable, *parents: argparse.ArgumentParser):
        subparser = subparsers.add_parser(name, help=action.__doc__, parents=parents)
        subparser.set_defaults(action=action)
        return subparser

    add_command("list", _list)
    add_command("describe", _describe).add_argument("job")
    run_parser = add_command("run", _run, query_parser)
    run_parser.add_argument("job")
    add_parameter_option(run_parser)
    add_command("sql", _sql, query_parser).add_argument(
        "statements", nargs="+", metavar="statement"
    )
    add_command("tables", _tables, maintenance_parser)
    add_command("compact", _compact, maintenance_parser).add_argument("table")
    add_command("drop", _drop, maintenance_parser).add_argument("table")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` (default: `sys.argv[1:]`) and run the selected command."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("tillwatch").setLevel(logging.INFO)
    try:
        options.action(options)
    except _UsageError as error:
        parser.error(str(error))
