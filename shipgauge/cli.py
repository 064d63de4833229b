"""Run one job: ``python -m shipgauge JOB DATA_DIR [--out-dir DIR] [options]``."""

import argparse
import dataclasses
import inspect
import logging
import pkgutil
from collections.abc import Sequence
from datetime import datetime
from typing import get_args

from pyspark.sql import DataFrame

from shipgauge.jobs import Job, all_jobs
from shipgauge.quality.validation import Thresholds
from shipgauge.reports.summaries import ModelLoader
from shipgauge.runtime import cleanup_scratch
from shipgauge.session import build_session

_PARSERS = {datetime: datetime.fromisoformat, ModelLoader: pkgutil.resolve_name}
_THRESHOLD_FIELDS = dataclasses.fields(Thresholds)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and an option for each job parameter."""
    parser = argparse.ArgumentParser(
        prog="shipgauge", description="Repository analytics on Spark."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in all_jobs().items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        _add_arguments(
            subparsers.add_parser(name, help=summary, description=description), job
        )
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run the job and return the exit code: 1 if it is a pipeline with a failed task, else 0."""
    options = vars(build_parser().parse_args(arguments))
    job = options.pop("job")
    result_dir = options.pop("result")
    num_rows = options.pop("show")
    if "thresholds" in inspect.signature(job).parameters:
        options["thresholds"] = Thresholds(
            *(options.pop(field.name) for field in _THRESHOLD_FIELDS)
        )

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shipgauge").setLevel(logging.INFO)
    spark = build_session(f"shipgauge {job.__name__}")
    try:
        result = job(spark, **options)
        if result_dir:
            result.write.parquet(result_dir)
        else:
            result.show(num_rows, truncate=60)
        return int(_has_failed_task(result))
    finally:
        cleanup_scratch(spark)


def _has_failed_task(result: DataFrame) -> bool:
    is_pipeline = {"task", "status"} <= set(result.columns)
    return is_pipeline and not result.filter("status = 'failed'").isEmpty()


def _add_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    parser.set_defaults(job=job)
    parser.add_argument("data_dir", help="the folder that holds the input tables")
    parser.add_argument("--result", help="write the result to this new Parquet folder")
    parser.add_argument(
        "--show", type=int, default=25, help="or print this many of its rows"
    )
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        if parameter.annotation is Thresholds:
            for field in _THRESHOLD_FIELDS:
                _add_option(parser, field.name, field.type, field.default)
        else:
            _add_option(parser, parameter.name, parameter.annotation, parameter.default)


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation: type, default
) -> None:
    flag = "--" + name.replace("_", "-")
    option_type, *_ = get_args(annotation) or [annotation]
    if option_type is bool:
        parser.add_argument(flag, action="store_true")
    elif default is inspect.Parameter.empty:
        parser.add_argument(
            flag, type=_PARSERS.get(option_type, option_type), required=True
        )
    else:
        converter = _PARSERS.get(option_type, option_type)
        parser.add_argument(
            flag, type=converter, default=default, help="default: %(default)s"
        )
