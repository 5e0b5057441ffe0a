"""Run a job from the command line, exposing its parameters as options."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from staymart.catalog import JOBS
from staymart.session import get_session
from staymart.sources.tables import Outputs

Jobs = Mapping[str, Callable[..., DataFrame]]


def main(argv: Sequence[str] | None = None, jobs: Jobs = JOBS) -> None:
    options = vars(_build_parser(jobs).parse_args(argv))
    job_name = options.pop("job")
    output_dir = options.pop("save_in")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("staymart").setLevel(logging.INFO)

    spark = get_session()
    result = jobs[job_name](spark, **options)
    if output_dir:
        result = Outputs(spark, output_dir).publish(job_name, result)
    result.show(truncate=40)


def _build_parser(jobs: Jobs) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="staymart", description="Run a job and show the start of its result."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("data_dir", help="the folder of input tables")
        subparser.add_argument(
            "--save-in",
            metavar="DIR",
            help="also publish the whole result as a table in this folder",
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            arg_type = str if parameter.default is None else type(parameter.default)
            flag = f"--{parameter.name.replace('_', '-')}"
            subparser.add_argument(
                flag,
                type=arg_type,
                default=parameter.default,
                help="default: %(default)s",
            )
    return parser
