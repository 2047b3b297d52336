"""Run a job from the command line: ``python -m tillworks JOB --input FOLDER --output FOLDER``."""

import argparse
import datetime
import inspect
from collections.abc import Callable, Sequence
from pathlib import Path
from typing import Any

from tillworks.plans.registry import JOBS
from tillworks.session import build_session
from tillworks.sources.exports import load_shop_from_exports
from tillworks.sources.scratch import scratch_scope
from tillworks.sources.shop import MissingInputError
from tillworks.sources.tables import Outputs, UnusableModelError

# ``add_argument`` keyword arguments for each supported job parameter type.
_OPTION_TYPES = {
    int: {"type": int},
    str: {"type": str},
    datetime.date: {"type": datetime.date.fromisoformat},
    Sequence[int]: {"type": int, "nargs": "+"},
    Sequence[datetime.date]: {"type": datetime.date.fromisoformat, "nargs": "+"},
}


def _get_job_options(job: Callable) -> dict[str, dict[str, Any]]:
    """Return a CLI option for each job-specific parameter, such as ``--top-n`` for ``top_n``."""
    _, _, *parameters = inspect.signature(job).parameters.values()
    options = {
        f"--{parameter.name.replace('_', '-')}": option_kwargs
        for parameter in parameters
        for param_type, option_kwargs in _OPTION_TYPES.items()
        if parameter.annotation in (param_type, param_type | None)
        and parameter.name != "output_dir"
    }
    supports_resume = any(parameter.name == "resume" for parameter in parameters)
    return (
        {**options, "--fresh": {"dest": "resume", "action": "store_false"}}
        if supports_resume
        else options
    )


def _build_parser() -> argparse.ArgumentParser:
    def format_job_help(name: str, job: Callable) -> str:
        lines = [inspect.getdoc(job).splitlines()[0], " ".join(_get_job_options(job))]
        return "\n      ".join([f"  {name}", *filter(None, lines)])

    parser = argparse.ArgumentParser(
        prog="tillworks",
        description="Run a retail analytics job and show its result.",
        epilog="\n".join(
            [
                "jobs and their own options:",
                *(format_job_help(name, job) for name, job in JOBS.items()),
            ]
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
        allow_abbrev=False,
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="JOB", help="one of the jobs listed below"
    )
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--input", metavar="FOLDER", help="folder of <table>.parquet inputs"
    )
    source_group.add_argument(
        "--exports",
        nargs=3,
        metavar=("DATABASE", "LEGACY_CSV", "CATALOG_CSV"),
        help="a SQLite file and the two feeds",
    )
    parser.add_argument(
        "--output",
        metavar="FOLDER",
        help="where the job's tables go; its result goes to results/JOB",
    )
    parser.add_argument(
        "--format",
        choices=["parquet", "csv", "json"],
        default="parquet",
        help="of the stored result",
    )
    parser.add_argument(
        "--sql",
        nargs="+",
        type=Path,
        metavar="FILE",
        help="own reports for sql_report_export",
    )
    parser.add_argument(
        "--rows", type=int, default=30, help="how many rows of the result to show"
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args, remaining_args = parser.parse_known_args(argv)
    job = JOBS[args.job]
    job_parser = argparse.ArgumentParser(
        prog=f"tillworks {args.job}", argument_default=argparse.SUPPRESS
    )
    for option, option_kwargs in _get_job_options(job).items():
        job_parser.add_argument(option, **option_kwargs)
    job_kwargs = vars(job_parser.parse_args(remaining_args))
    parameters = inspect.signature(job).parameters

    if args.exports and "source" not in parameters:
        parser.error(f"{args.job} streams its input and needs --input")
    if args.sql and "statements" not in parameters:
        parser.error(f"{args.job} takes no --sql")
    if "output_dir" in parameters:
        job_kwargs["output_dir"] = args.output
    if args.sql:
        job_kwargs["statements"] = {
            file.stem: file.read_text(encoding="utf-8") for file in args.sql
        }

    spark = build_session(args.master)
    spark.sparkContext.setLogLevel("ERROR")
    source = args.input or load_shop_from_exports(
        spark, *args.exports, quarantine_dir=args.output
    )
    try:
        with scratch_scope():
            result = job(spark, source, **job_kwargs)
            if args.output:
                result = Outputs(spark, args.output).publish(
                    f"results/{args.job}", result, args.format
                )
            result.show(args.rows, truncate=40)
    except (MissingInputError, UnusableModelError) as error:
        parser.exit(1, f"tillworks: {error}\n")
