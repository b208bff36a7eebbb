"""Erase players from a data directory so that reloading cannot restore them.

The cleaned tables form a new data directory that replaces the old one. Two extra tables there let an interrupted
erasure resume: ``erased_players`` stores a digest of every player ever erased, never the raw id, and
``erasure_log`` stores the counts that the latest erasure computed before modifying any data.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ladderworks.operators.records import latest_per_key
from ladderworks.operators.redaction import (
    PLAYER_LISTS,
    ErasedPlayers,
    fingerprint_players,
    extract_listed_players,
    redacted,
)
from ladderworks.schemas import SCHEMAS
from ladderworks.session import run_concurrently
from ladderworks.sources import files
from ladderworks.sources.inputs import read_table
from ladderworks.sources.scratch import scratch_scope, stage, stage_with_metrics
from ladderworks.sources.tables import BatchId, Table
from ladderworks.sources.warehouse import Warehouse

# Player id column of each table whose matching rows are deleted rather than redacted.
_PLAYER_ID_COLUMNS = {
    "players": "puuid",
    "participant_stats": "puuid",
    "participant_batches": "puuid",
    "history_fetches": "puuid",
    "summoner_fetches": "body.puuid",
}


class IncompleteErasureError(RuntimeError):
    """Raised when the output directory still contains, or may contain, data of an erased player."""


def player_erasure(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    players_path: str | None = None,
) -> DataFrame:
    """Rewrite all seven tables without the closed accounts, or without the ``puuid`` values in ``players_path``.

    Returns per-table counts of deleted rows and redacted bodies, and of the rows and players that remain.
    """
    histories = read_table(spark, data_dir, "history_fetches")
    players = (
        spark.read.parquet(players_path)
        if players_path
        else find_closed_accounts(histories)
    )
    return erase_players(players, Warehouse.for_run(spark, data_dir, output_dir))


def find_closed_accounts(histories: DataFrame) -> DataFrame:
    """Return the ``puuid`` of each player whose latest history request returned HTTP 404."""
    return (
        latest_per_key(histories, "puuid").filter("http_status = 404").select("puuid")
    )


@scratch_scope()
def erase_players(players: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Erase ``players`` from the warehouse's seven tables, which are initialized from the imported tables.

    The players' own rows are deleted. In valid bodies their entries are kept with the personal fields removed, so
    other players' ranks do not change; an invalid body that contains one of their ids is set to null. Each table is
    published atomically, then read back and verified, and its earlier versions are expired.

    A rerun completes the remaining tables for all players requested so far. Raises :class:`IncompleteErasureError` if
    an erased player is still found, or if earlier runs left files that may contain one; delete those files and retry.
    """
    spark = warehouse.spark
    if files.names(
        spark,
        f"{warehouse.root}/{{{','.join(SCHEMAS)}}}.{{{','.join(files.FORMAT_OPTIONS)}}}",
    ):
        raise ValueError(
            f"{warehouse.root} holds landed files, which are never changed; erase into another folder"
        )
    fingerprints = fingerprint_players(players)
    registry = warehouse.ranged("erased_players", "id_digest", fingerprints.schema)
    registry.append_missing(fingerprints)
    batch = BatchId("erasure", registry.version().number)
    erased = ErasedPlayers.of(registry.read())

    tables = {name: _get_output_table(warehouse, name) for name in SCHEMAS}
    pending_tables = {
        name: table
        for name, table in tables.items()
        if not table.version().holds(batch)
    }
    plans = _map_tables_concurrently(
        spark, partial(_plan_erasure, erased), pending_tables
    )
    log = warehouse.table("erasure_log")
    if pending_tables:
        counts = {name: counts for name, (_, counts) in plans.items()}
        log.replace(_counts_to_df(spark, counts, "deleted_rows", "changed_rows"), batch)
        _map_tables_concurrently(
            spark,
            lambda name, table: table.replace(plans[name][0], batch),
            pending_tables,
        )

    verified_counts = _map_tables_concurrently(
        spark, partial(_verify_erasure, erased), tables
    )
    _drop_earlier_versions(list(tables.values()), batch)
    return log.read().join(
        _counts_to_df(spark, verified_counts, "row_count", "player_count"), "table_name"
    )


def _get_output_table(warehouse: Warehouse, name: str) -> Table:
    """Return the output table ``name``. Reads fall back to the imported table until the first write."""
    if name in ("players", "participant_stats"):
        return warehouse.players if name == "players" else warehouse.facts
    return warehouse.table(name, warehouse.imported(name))


def _plan_erasure(
    erased: ErasedPlayers, name: str, table: Table
) -> tuple[DataFrame, tuple[int, int]]:
    """Return the cleaned rows and the counts of deleted and changed rows."""
    df = table.read()
    if name not in PLAYER_LISTS:
        return erased.without(df, _PLAYER_ID_COLUMNS[name]), (
            erased.among(df, _PLAYER_ID_COLUMNS[name]).count(),
            0,
        )
    mentions, metrics = stage_with_metrics(
        erased.mentions(stage(extract_listed_players(df, name))), count="count(*)"
    )
    changed_count = (
        df.join(mentions, "fetch_seq", "left_semi").count() if metrics["count"] else 0
    )
    return redacted(df, name, mentions, metrics["count"]), (0, changed_count)


def _verify_erasure(erased: ErasedPlayers, name: str, table: Table) -> tuple[int, int]:
    """Verify that the table contains no erased players, and return its row count and distinct player count."""
    df = table.read()
    if name in PLAYER_LISTS:
        df = stage(extract_listed_players(df, name))
        violations = erased.mentions(df)
        puuids_expr = "puuids"
    else:
        violations = erased.among(df, _PLAYER_ID_COLUMNS[name])
        puuids_expr = f"array({_PLAYER_ID_COLUMNS[name]})"
    if not violations.isEmpty():
        raise IncompleteErasureError(f"{table.path} still holds an erased player")
    exploded = df.selectExpr(f"posexplode_outer({puuids_expr}) AS (position, puuid)")
    return tuple(
        exploded.selectExpr(
            "count_if(coalesce(position, 0) = 0)", "count(DISTINCT puuid)"
        ).first()
    )


def _drop_earlier_versions(tables: list[Table], batch: BatchId) -> None:
    orphan_paths = []
    for table in tables:
        table.expire(1)
        # At version 1 of the first erasure, orphan files can only be interrupted writes of the same cleaned rows.
        if table.version().number > 1 or batch.number > 1:
            orphan_paths += table.unused(1)
    if orphan_paths:
        raise IncompleteErasureError(
            "Earlier runs left files that may hold erased players:\n"
            + "\n".join(orphan_paths)
        )


def _map_tables_concurrently(
    spark: SparkSession, action, tables: dict[str, Table]
) -> dict:
    actions = [partial(action, name, table) for name, table in tables.items()]
    return dict(zip(tables, run_concurrently(spark, *actions))) if tables else {}


def _counts_to_df(
    spark: SparkSession, counts: dict[str, tuple[int, int]], *columns: str
) -> DataFrame:
    values = ", ".join(
        f"('{name}', {first}L, {second}L)" for name, (first, second) in counts.items()
    )
    return spark.sql(f"VALUES {values}").toDF("table_name", *columns)
