"""Run any job in :mod:`fleetledger.plans` from the command line."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from fleetledger.functions.commands import Quoting
from fleetledger.operators.alerts import AlertPolicy
from fleetledger.plans import (
    backups,
    failure_reports,
    ingestion,
    job_reports,
    learning,
    monitoring,
    stages,
    streams,
)
from fleetledger.session import build_session
from fleetledger.sources.exports import FORMATS

_JOB_MODULES = (
    monitoring,
    ingestion,
    backups,
    job_reports,
    failure_reports,
    learning,
    streams,
    stages,
)

_TIME_OPTION_KWARGS = {"type": datetime.fromisoformat, "metavar": "TIME"}
# Maps job parameter names to their argparse settings.
_OPTIONS = {
    "state_dir": {
        "help": "folder of the stored state; without it the run is a rehearsal"
    },
    "plans_dir": {"help": "folder of a restore plan stream"},
    "output_dir": {"help": "folder to store the result in"},
    "as_of": {
        **_TIME_OPTION_KWARGS,
        "help": "the present moment on the fleet's clock (default: now)",
    },
    "collected_at": {
        **_TIME_OPTION_KWARGS,
        "help": "when the delivery arrived (default: now)",
    },
    "target": {
        **_TIME_OPTION_KWARGS,
        "required": True,
        "help": "the moment to restore to",
    },
    "cutoff": {
        **_TIME_OPTION_KWARGS,
        "required": True,
        "help": "learn from what happened before this moment",
    },
    "first_poll": {
        **_TIME_OPTION_KWARGS,
        "required": True,
        "help": "when the polling schedule begins",
    },
    "poll_minutes": {"type": int, "help": "time between polls"},
    "minutes": {"type": int, "help": "length of the lookback"},
    "retention_days": {
        "type": int,
        "help": "how far back restores must remain possible",
    },
    "quoting": {
        "choices": [mode.value for mode in Quoting],
        "help": "how names are written",
    },
    "export_format": {
        "choices": FORMATS,
        "help": "read exports in this format instead of tables",
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, then save its result or show the first rows."""
    options = vars(_build_parser().parse_args(argv))
    job, data_dir, save_path, num_rows = (
        options.pop(name) for name in ("job", "data_dir", "save", "show")
    )
    for name in options.keys() & {"as_of", "collected_at"}:
        options[name] = options[name] or datetime.now().replace(microsecond=0)
    if "profile" in options:
        options["policy"] = AlertPolicy(
            options.pop("default_recipient"), options.pop("profile")
        )
    logging.basicConfig()
    logging.getLogger("fleetledger").setLevel(logging.INFO)

    job_kwargs = {name: value for name, value in options.items() if value is not None}
    result_df = job(build_session(), data_dir, **job_kwargs)
    if save_path:
        result_df.write.parquet(save_path)
    else:
        result_df.show(num_rows, truncate=60)


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all public job functions, keyed by name."""
    return {
        name: member
        for module in _JOB_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="fleetledger", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in get_all_jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="folder that holds the fleet's tables")
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result to a new Parquet folder"
        )
        subparser.add_argument(
            "--show", metavar="N", type=int, default=20, help="rows to print"
        )
        job_params = inspect.signature(job).parameters
        for param in filter(_OPTIONS.__contains__, job_params):
            subparser.add_argument(f"--{param.replace('_', '-')}", **_OPTIONS[param])
        if "policy" in job_params:
            subparser.add_argument(
                "--default-recipient", help="address for jobs that have none"
            )
            subparser.add_argument(
                "--profile", default=AlertPolicy.profile, help="mail profile"
            )
    return parser
