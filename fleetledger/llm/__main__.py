"""Apply one corpus operator to the tables of a folder and store its result as Parquet."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from fleetledger.llm import queries
from fleetledger.session import build_session

_JOBS = (
    queries.personal_data,
    queries.languages,
    queries.conversation_threads,
    queries.license_matches,
    queries.near_duplicates,
    queries.quality_verdicts,
    queries.without_boilerplate,
    queries.token_digests,
    queries.benchmark_leaks,
    queries.repeated_strings,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified on the command line."""
    parser = argparse.ArgumentParser(prog="fleetledger.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in _JOBS:
        subparser = subparsers.add_parser(job.__name__, help=inspect.getdoc(job))
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="folder that holds the tables")
        subparser.add_argument("output_dir", help="new folder for the result")
    options = parser.parse_args(argv)
    options.job(build_session(), options.data_dir).write.parquet(options.output_dir)


if __name__ == "__main__":
    main()
