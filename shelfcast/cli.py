"""Command-line interface: ``python -m shelfcast JOB DATA_DIR [options]``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from typing import get_args

from pyspark.sql import DataFrame

from shelfcast.plans.catalog import JOBS, TOOLS
from shelfcast.session import build_session, configure_shuffle_partitions
from shelfcast.sources.folders import Folder

Jobs = Mapping[str, Callable[..., DataFrame]]


def build_parser(jobs: Jobs = JOBS | TOOLS) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, exposing keyword-only parameters as options."""
    parser = argparse.ArgumentParser(
        prog="shelfcast", description="Run a job on Apache Spark."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "data_dir", help="folder of input tables or delivered CSV files"
        )
        if "warehouse" in inspect.signature(job).parameters:
            subparser.add_argument(
                "--warehouse", help="folder of stored tables and models"
            )
        subparser.add_argument(
            "--output", help="new folder for the result, instead of showing it"
        )
        subparser.add_argument(
            "--format", choices=["parquet", "csv", "json"], default="parquet"
        )
        subparser.add_argument(
            "--show", type=int, default=25, metavar="ROWS", help="rows to show"
        )
        _add_job_arguments(subparser, job)
    return parser


def main(argv: Sequence[str] | None = None, jobs: Jobs = JOBS | TOOLS) -> None:
    """Run the selected job and write or display its result."""
    options = vars(build_parser(jobs).parse_args(argv))
    job, output_path, file_format, num_rows = map(
        options.pop, ["job", "output", "format", "show"]
    )
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("shelfcast").setLevel(logging.INFO)
    spark = build_session()
    folders = [
        Folder(spark, path)
        for path in map(options.get, ["data_dir", "warehouse"])
        if path
    ]
    configure_shuffle_partitions(
        spark, max((folder.size() for folder in folders if folder.exists()), default=0)
    )
    result_df = job(spark, **options)
    if output_path:
        writer = result_df.write.format(file_format)
        writer.options(header=True, escape='"', ignoreNullFields=False).save(
            output_path
        )
    else:
        result_df.show(num_rows, truncate=False)


def _add_job_arguments(
    parser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    for parameter in inspect.signature(job).parameters.values():
        if parameter.kind is parameter.KEYWORD_ONLY:
            required = parameter.default is parameter.empty
            parser.add_argument(
                "--" + parameter.name.replace("_", "-"),
                type=next(iter(get_args(parameter.annotation)), parameter.annotation),
                required=required,
                default=None if required else parameter.default,
                help=None if required else "default: %(default)s",
            )
