"""CLI entry point: `python -m brackish JOB --data FOLDER [--output FOLDER] [options]`."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from brackish.jobs import JOBS
from brackish.operators.columns import UnusableInputError
from brackish.session import build_session
from brackish.sources.datasets import Output
from brackish.sources.formats import CSV, PARQUET, TSV

_FORMATS = {"parquet": PARQUET, "tsv": TSV, "csv": CSV}


def build_parser(
    jobs: Mapping[str, Callable] = JOBS,
    program: str = "brackish",
    description: str = "Curate, report on and analyse coastal water-quality data.",
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job.

    Each job must accept a SparkSession and a data directory, followed by its own options.
    """
    parser = argparse.ArgumentParser(prog=program, description=description)
    subparsers = parser.add_subparsers(dest="job_name", metavar="JOB", required=True)
    for name, job in jobs.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--data", required=True, help="folder that holds the input tables"
        )
        subparser.add_argument(
            "--output", help="folder to publish in; without it, rows are shown"
        )
        if not _writes_own_output(job):
            subparser.add_argument("--format", choices=_FORMATS, default="parquet")
        for param in list(inspect.signature(job).parameters.values())[2:]:
            if param.name != "output_dir":
                _add_option(subparser, param)
    return parser


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> None:
    parser = parser or build_parser()
    options = vars(parser.parse_args(argv))
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("brackish").setLevel(logging.INFO)
    try:
        _run_job(**options)
    except (FileNotFoundError, UnusableInputError) as error:
        raise SystemExit(f"{parser.prog}: {error}") from None


def _run_job(
    job_name: str,
    job: Callable,
    data: str,
    output: str | None,
    format: str = "parquet",
    **options,
) -> None:
    spark = build_session()
    if _writes_own_output(job):
        result_df = job(spark, data, output, **options)
    else:
        result_df = job(spark, data, **options)
        if output:
            Output(spark, output).publish(job_name, result_df, _FORMATS[format])
    if not output:
        result_df.show()


def _writes_own_output(job: Callable) -> bool:
    return "output_dir" in inspect.signature(job).parameters


def _add_option(subparser: argparse.ArgumentParser, param: inspect.Parameter) -> None:
    """Add a CLI option for a job's keyword argument, inferring its type from the default."""
    is_sequence = isinstance(param.default, tuple) or str(param.annotation).startswith(
        "Sequence"
    )
    example = param.default[0] if is_sequence and param.default else param.default
    subparser.add_argument(
        "--" + param.name.replace("_", "-"),
        type={date: date.fromisoformat, type(None): str}.get(
            type(example), type(example)
        ),
        nargs="+" if is_sequence else None,
        default=param.default,
        help="default: %(default)s",
    )
