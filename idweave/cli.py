"""Resolve linked identifiers into identities."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from typing import get_type_hints

from pyspark.sql import DataFrame, SparkSession

from idweave.operators.changes import MEMBER_KEY
from idweave.operators.views import run_sql
from idweave.plans.catalog import discover_jobs
from idweave.plans.runs import run_link_files, run_link_table, run_resumably
from idweave.session import get_or_create_session
from idweave.sources.folders import join_path, write_table
from idweave.sources.keyed_table import KeyedTable
from idweave.sources.link_files import read_link_files, stream_link_files
from idweave.sources.profile_files import FORMATS
from idweave.sources.scratch import scratch_scope
from idweave.streaming.links import ingest, keep_members
from idweave.streaming.sinks import run_available_now

# argparse options for each job parameter type. Parameters of any other type remain strings.
_SETTING_FORMATS = {
    int: {"type": int},
    float: {"type": float},
    date: {"type": date.fromisoformat},
    Sequence[int]: {"type": int, "nargs": "+"},
    Sequence[date]: {"type": date.fromisoformat, "nargs": "+"},
}
_RESULT_HELP = "folder that receives result/ (default: print the first rows)"


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command and remove its scratch tables when it ends."""
    options = _parser().parse_args(argv)
    if options.command == "list":
        for name, job in discover_jobs().items():
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("idweave").setLevel(logging.INFO)
    spark = get_or_create_session()
    with scratch_scope(spark):
        options.run(spark, options)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="idweave", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)

    resolve = commands.add_parser(
        "resolve", help="resolve a folder of link files into profiles"
    )
    resolve.add_argument("input", help="folder of link files")
    resolve.add_argument(
        "output", help="folder that receives profiles/ and quarantine/"
    )
    resolve.add_argument(
        "--contraction", action="store_true", help="simplify the edge list first"
    )
    resolve.add_argument("--format", choices=FORMATS, default="parquet")
    resolve.add_argument(
        "--preview", action="store_true", help="print the first rows of each stage"
    )
    resolve.set_defaults(run=_resolve)

    daily = commands.add_parser(
        "daily", help="resolve a link table and publish the day's snapshot of profiles"
    )
    daily.add_argument("input", help="Parquet link table")
    daily.add_argument(
        "output",
        help="folder that keeps profiles/ and quarantine/, partitioned by date",
    )
    daily.set_defaults(run=_daily)

    members = commands.add_parser(
        "members", help="resolve a link table into members; run it again after a stop"
    )
    members.add_argument("input", help="Parquet link table")
    members.add_argument(
        "output", help="folder that keeps progress/ and receives members/"
    )
    members.set_defaults(run=_members)

    update = commands.add_parser(
        "update", help="take in the link files that are new since the last update"
    )
    update.add_argument("input", help="folder in which link files arrive")
    update.add_argument(
        "output",
        help="folder that keeps links/, quarantine/, members/ and checkpoints/",
    )
    update.add_argument(
        "--files-per-batch",
        type=int,
        help="most files in one batch (default: all that are new)",
    )
    update.set_defaults(run=_update)

    sql = commands.add_parser(
        "sql",
        help="run SQL over the views links, edges, vertices, members and profiles",
    )
    sql.add_argument("input", help="folder of link files")
    sql.add_argument("statement")
    sql.add_argument("--output", help=_RESULT_HELP)
    sql.set_defaults(run=_sql)

    for command in (resolve, daily, members, sql):
        command.add_argument(
            "--threshold",
            type=float,
            default=0,
            help="least summed weight that joins a pair",
        )
    for command in (resolve, daily):
        command.add_argument(
            "--run-date", help="generate_date as yyyyMMdd (default: today)"
        )

    job = commands.add_parser("job", help="run one of the listed jobs on a data folder")
    job.set_defaults(run=_run_job)
    job_parsers = job.add_subparsers(
        dest="name", metavar="name", required=True, help="see the command 'list'"
    )
    for name, job_func in discover_jobs().items():
        _add_job_arguments(
            job_parsers.add_parser(name, description=inspect.getdoc(job_func)), job_func
        )
    commands.add_parser("list", help="list the jobs")
    return parser


def _settings_of(job: Callable) -> list[inspect.Parameter]:
    """Return a job's parameters after (spark, data_dir)."""
    return list(inspect.signature(job).parameters.values())[2:]


def _add_job_arguments(parser: argparse.ArgumentParser, job: Callable) -> None:
    """Add a command-line option for each job parameter."""
    parser.add_argument("data_dir", help="folder of the standard Parquet tables")
    parser.add_argument("--output", help=_RESULT_HELP)
    type_hints = get_type_hints(job)
    for param in _settings_of(job):
        if param.name != "output":
            option = f"--{param.name.replace('_', '-')}"
            kwargs = _SETTING_FORMATS.get(type_hints[param.name], {})
            parser.add_argument(
                option, default=param.default, help="default: %(default)s", **kwargs
            )


def _resolve(spark: SparkSession, options: argparse.Namespace) -> None:
    run_link_files(
        spark,
        options.input,
        options.output,
        options.contraction,
        threshold=options.threshold,
        run_date=options.run_date,
        file_format=options.format,
        preview=options.preview,
    )


def _daily(spark: SparkSession, options: argparse.Namespace) -> None:
    run_link_table(
        spark.read.parquet(options.input),
        options.output,
        options.run_date,
        options.threshold,
    )


def _members(spark: SparkSession, options: argparse.Namespace) -> None:
    run_resumably(spark, options.input, options.output, options.threshold)


def _update(spark: SparkSession, options: argparse.Namespace) -> None:
    stream = stream_link_files(spark, options.input, options.files_per_batch)
    links, quarantine, members, checkpoints = (
        join_path(options.output, name)
        for name in ("links", "quarantine", "members", "checkpoints")
    )
    members_sink = keep_members(
        stream,
        KeyedTable(spark, members, MEMBER_KEY),
        join_path(checkpoints, "members"),
    )
    run_available_now(
        spark, *ingest(stream, links, quarantine, checkpoints), members_sink
    )


def _sql(spark: SparkSession, options: argparse.Namespace) -> None:
    _output_result(
        run_sql(
            read_link_files(spark, options.input), options.statement, options.threshold
        ),
        options.output,
    )


def _run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    job = discover_jobs()[options.name]
    job_kwargs = {
        param.name: getattr(options, param.name) for param in _settings_of(job)
    }
    _output_result(job(spark, options.data_dir, **job_kwargs), options.output)


def _output_result(result: DataFrame, output_dir: str | None) -> None:
    if output_dir:
        write_table(result, join_path(output_dir, "result"))
    else:
        result.show(truncate=False)
