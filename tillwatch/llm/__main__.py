"""Run one corpus job, and write its result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from tillwatch.cli import add_parameter_option
from tillwatch.jobs import get_default_parameters, get_module_jobs, summary
from tillwatch.llm import queries
from tillwatch.session import build_session
from tillwatch.sources.scratch import scratch_scope


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` (the command-line arguments by default) and run the selected job."""
    jobs = get_module_jobs(queries)
    parser = argparse.ArgumentParser(
        prog="python -m tillwatch.llm",
        description=__doc__,
        epilog="\n".join(f"{name:22} {summary(job)}" for name, job in jobs.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=jobs, metavar="job", help="one of those below")
    parser.add_argument("--data", required=True, help="the corpus folder")
    parser.add_argument("--out", required=True, help="a new folder for the result")
    parser.add_argument(
        "--master", help="a Spark master, unless spark-submit names one"
    )
    add_parameter_option(parser)
    args = parser.parse_args(argv)
    job = jobs[args.job]
    parameters = dict(args.parameters)
    if parameters.keys() - get_default_parameters(job).keys():
        parser.error(f"the parameters of {args.job} are {get_default_parameters(job)}")
    spark = build_session(args.master)
    with scratch_scope(spark):
        job(spark, args.data, **parameters).write.parquet(args.out)


if __name__ == "__main__":
    main()
