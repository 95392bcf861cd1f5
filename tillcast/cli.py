"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from tillcast.errors import TillcastError
from tillcast.evaluation.accuracy import METRICS
from tillcast.models.families import ALL_FAMILIES
from tillcast.plans import (
    cleaning,
    corrections,
    feeds,
    filed,
    forecast,
    hierarchy,
    ingest,
    items,
    models,
    month_close,
    prepare,
    refresh,
    reviews,
    shipments,
    stages,
)
from tillcast.session import build_session
from tillcast.sources.storage import table_path, write_table

logger = logging.getLogger("tillcast")

JOB_MODULES = (
    stages,
    month_close,
    ingest,
    corrections,
    prepare,
    cleaning,
    hierarchy,
    models,
    forecast,
    reviews,
    refresh,
    filed,
    items,
    shipments,
    feeds,
)


def cutoff_month(text: str) -> date | None:
    """Parse a YYYY-MM string into the first day of that month, or return None for 'latest'."""
    return None if text == "latest" else date.fromisoformat(f"{text}-01")


# Job parameters that can be set from the command line.
OPTIONS = {
    "cutoff": {
        "type": cutoff_month,
        "help": "last training month as YYYY-MM, or 'latest' to hold out the last six",
    },
    "stage": {
        "choices": stages.STAGES,
        "help": "run only this stage, even if it has finished before",
    },
    "families": {
        "nargs": "+",
        "choices": ALL_FAMILIES,
        "help": "the model families to fit",
    },
    "metrics": {
        "nargs": "+",
        "choices": list(METRICS),
        "help": "the metrics to compute",
    },
    "origin": {
        "type": cutoff_month,
        "help": "compute this month close again, given as YYYY-MM",
    },
    "batches": {"type": int, "help": "the number of batches in which a feed is read"},
    "steps": {"type": int, "help": "the number of months to forecast"},
    "tolerance": {
        "type": float,
        "help": "the error that reconciled means may have in all, or 0 for exact ones",
    },
    "delivery_dir": {
        "help": "the folder that holds new unit_reports or price_revisions, if not the input folder"
    },
    "report_dir": {"help": "the folder that holds a published year_end_report.csv"},
    "store_id": {"help": "the store to inspect"},
    "dept_id": {"help": "the department to inspect"},
    "measure": {"help": "the measure to inspect"},
}


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name: public functions in the job modules that require only ``spark`` and ``data_dir``."""

    def is_job(func: Callable) -> bool:
        parameters = inspect.signature(func).parameters.values()
        return [param.name for param in parameters if param.default is param.empty] == [
            "spark",
            "data_dir",
        ]

    return {
        name: func
        for module in JOB_MODULES
        for name, func in vars(module).items()
        if inspect.isfunction(func) and func.__module__ == module.__name__
        if not name.startswith("_") and is_job(func)
    }


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, deriving subcommands and help text from job signatures and docstrings."""
    parser = argparse.ArgumentParser(
        prog="tillcast", description="Hierarchical retail sales forecasting on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs().items():
        description = inspect.getdoc(job).replace("``", "")
        parameters = inspect.signature(job).parameters
        command = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            argument_default=argparse.SUPPRESS,
        )
        command.add_argument(
            "--input", required=True, help="the folder that holds the input tables"
        )
        if "output_dir" in parameters:
            command.add_argument(
                "--output",
                dest="output_dir",
                required=True,
                help="the folder for the job's tables",
            )
        else:
            command.add_argument(
                "--output",
                help=f"store the result here as {name}.parquet instead of showing it",
            )
        for option in filter(OPTIONS.__contains__, parameters):
            command.add_argument(f"--{option.replace('_', '-')}", **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit status."""
    options = vars(build_parser().parse_args(argv))
    job_name = options.pop("job")
    data_dir = options.pop("input")
    result_dir = options.pop("output", None)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    try:
        result = jobs()[job_name](build_session(), data_dir, **options)
    except TillcastError as error:
        logger.error("%s", error)
        return 1
    if result_dir:
        write_table(result, table_path(result_dir, job_name))
    elif "output_dir" not in options:
        result.show(truncate=False)
    return 0
