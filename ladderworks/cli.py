"""Command-line interface: ``python -m ladderworks <job> <data_dir> [options]``."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence

from ladderworks.jobs import discover_jobs
from ladderworks.plans.loads.bootstrap import import_database
from ladderworks.session import build_session
from ladderworks.sources.database import Database
from ladderworks.sources.files import FORMAT_OPTIONS
from ladderworks.sources.landing import Landing
from ladderworks.sources.ranges import RangedTable
from ladderworks.sources.warehouse import Warehouse
from ladderworks.streaming.fetching import (
    follow_document_waits,
    follow_fetch_health,
    follow_new_match_ids,
)
from ladderworks.streaming.ingest_log import follow_logged_matches
from ladderworks.streaming.loads import (
    follow_champion_stats,
    follow_ladders,
    follow_matches,
)
from ladderworks.streaming.players import follow_play_sessions, follow_point_changes

STREAMS = {
    "matches": follow_matches,
    "logged_matches": follow_logged_matches,
    "ladders": follow_ladders,
    "champion_stats": follow_champion_stats,
    "new_match_ids": follow_new_match_ids,
    "fetch_health": follow_fetch_health,
    "document_waits": follow_document_waits,
    "point_changes": follow_point_changes,
    "play_sessions": follow_play_sessions,
}


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("ladderworks").setLevel(logging.INFO)
    options.pop("command")(**options)


def _run_job(
    job: Callable,
    data_dir: str,
    save: str | None,
    file_format: str,
    show: int,
    **settings,
) -> None:
    result = job(build_session(), data_dir, **settings)
    if save:
        result.write.save(save, file_format, **FORMAT_OPTIONS[file_format])
    else:
        result.show(show, truncate=40)


def _run_stream(
    stream: str,
    landing_dir: str,
    output_dir: str,
    import_dir: str | None,
    **landing_options,
) -> None:
    spark = build_session()
    STREAMS[stream](
        Landing(spark, landing_dir, **landing_options),
        Warehouse(spark, output_dir, import_dir),
    )


def _import_database(data_dir: str, ladder_id: int | None) -> None:
    import_database(Database.from_environment(build_session()), data_dir, ladder_id)


def _compact_table(output_dir: str, table: str, columns: list[str]) -> None:
    target = Warehouse(build_session(), output_dir).table(table)
    if layout := target.version().layout:
        RangedTable(target.spark, target.path, **layout).compact()
    else:
        target.replace(
            target.read().orderBy(*columns)
            if columns
            else target.read().hint("rebalance")
        )


def _list_unused_files(output_dir: str, table: str, keep: int | None) -> None:
    target = Warehouse(build_session(), output_dir).table(table)
    for path in target.unused(target.kept_versions if keep is None else keep):
        print(path)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ladderworks", description="Loads and reports for ranked team games."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, description: str, **defaults) -> argparse.ArgumentParser:
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(**defaults)
        return subparser

    command = add_command(
        "follow",
        "Run a stream over the files that have landed since its last run.",
        command=_run_stream,
    )
    command.add_argument("stream", choices=STREAMS)
    command.add_argument(
        "landing_dir", help="folder with one subfolder of files per feed"
    )
    command.add_argument(
        "output_dir", help="warehouse folder, which also keeps the stream's progress"
    )
    command.add_argument(
        "--import-dir",
        help="data folder from whose stored tables a new warehouse starts",
    )
    command.add_argument(
        "--format", dest="file_format", choices=FORMAT_OPTIONS, default="parquet"
    )
    batch_limit = command.add_mutually_exclusive_group()
    batch_limit.add_argument(
        "--files-per-batch",
        type=int,
        help="work through a backlog in batches of this many files",
    )
    batch_limit.add_argument(
        "--bytes-per-batch",
        type=int,
        help="or in batches of files that have this many bytes in all",
    )

    command = add_command(
        "import_database",
        "Copy both tables from LADDERWORKS_DB_URL to a folder.",
        command=_import_database,
    )
    command.add_argument("data_dir")
    command.add_argument(
        "--ladder-id",
        type=int,
        help="the ladder of a players table that has no such column",
    )

    command = add_command(
        "compact",
        "Merge the folders that loads and streams have added to a table.",
        command=_compact_table,
    )
    command.add_argument("output_dir")
    command.add_argument("table")
    command.add_argument(
        "columns",
        nargs="*",
        help="columns to sort by, unless the table is kept in key ranges",
    )

    command = add_command(
        "unused",
        "List what earlier runs have left in a table and no kept version needs.",
        command=_list_unused_files,
    )
    command.add_argument("output_dir")
    command.add_argument("table")
    command.add_argument(
        "--keep",
        type=int,
        metavar="VERSIONS",
        help="default: spark.ladderworks.keptVersions",
    )

    for name, job in sorted(discover_jobs().items()):
        command = add_command(name, inspect.getdoc(job), command=_run_job, job=job)
        command.add_argument(
            "data_dir", help="folder with the feeds and the stored tables"
        )
        command.add_argument(
            "--save", metavar="FOLDER", help="write the result to this new folder"
        )
        command.add_argument(
            "--format", dest="file_format", choices=FORMAT_OPTIONS, default="parquet"
        )
        command.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows to print without --save",
        )
        _add_job_options(command, job)
    return parser


def _add_job_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    """Add a command-line option for each keyword-only parameter of the job."""
    for parameter in inspect.signature(job).parameters.values():
        if parameter.kind is parameter.KEYWORD_ONLY:
            value_type = (
                typing.get_args(parameter.annotation) or [parameter.annotation]
            )[0]
            flag = "--" + parameter.name.replace("_", "-")
            parser.add_argument(
                flag,
                type=value_type,
                default=parameter.default,
                help="default: %(default)s",
            )
