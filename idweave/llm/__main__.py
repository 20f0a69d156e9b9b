"""Command-line interface for the corpus jobs: ``python -m idweave.llm JOB DATA_DIR [--output FOLDER]``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from idweave.llm.jobs import JOBS
from idweave.session import get_or_create_session
from idweave.sources.folders import join_path, write_table
from idweave.sources.scratch import scratch_scope


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job with its default settings. Its scratch tables are removed when it ends."""
    parser = argparse.ArgumentParser(prog="python -m idweave.llm")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("data_dir", help="folder of the corpus tables")
        subparser.add_argument(
            "--output",
            help="folder that receives result/ (default: print the first rows)",
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    spark = get_or_create_session()
    with scratch_scope(spark):
        result = args.job(spark, args.data_dir)
        if args.output:
            write_table(result, join_path(args.output, "result"))
        else:
            result.show()


if __name__ == "__main__":
    main()
