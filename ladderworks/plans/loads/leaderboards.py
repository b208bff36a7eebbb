"""Leaderboard load: build the ``players`` table from ladder responses.

The feed is append-only, and earlier loads have already processed nearly all of it. The load is therefore incremental:
``ladder_verdicts`` stores each response's validation result (verdict), and only bodies without one are parsed.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_repeat, col, explode, expr, isnotnull, lit, when

from ladderworks.functions.documents import json_text
from ladderworks.operators.bloom import likely_among
from ladderworks.operators.counts import log_counts
from ladderworks.operators.ladders import (
    ENTRY_COLUMNS,
    leaderboard_rows,
    parse_ladders,
    explode_ranked_entries,
)
from ladderworks.operators.records import repartition_for_parsing
from ladderworks.schemas import LEADERBOARD_SIZE
from ladderworks.session import run_concurrently
from ladderworks.sources.inputs import read_table
from ladderworks.sources.ranges import Extent, RangedTable
from ladderworks.sources.scratch import scratch_scope, stage_with_metrics
from ladderworks.sources.tables import BatchId
from ladderworks.sources.warehouse import Warehouse

# A verdict is only valid for the leaderboard size it was computed with.
_VERDICTS_SCHEMA = "fetch_seq BIGINT, leaderboard_rank INT, ladder_id BIGINT, verdict STRING, last_rank INT, size INT"

# Counts logged by each load, as SQL aggregates over its verdicts.
_COUNT_AGGREGATES = {
    "failed_fetches": "count_if(verdict = 'failed')",
    "unsound_bodies": "count_if(verdict IN ('unreadable', 'mistyped'))",
    "leaderboards": "count_if(verdict = 'usable')",
    "rejected_entries": "count(leaderboard_rank)",
}


def leaderboard_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    size: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Replace each ladder's stored leaderboard with the one from its latest usable response.

    A ladder whose fetches all failed or were empty keeps its existing rows, so an outage never empties the page.
    Returns the ``players`` table, read back after the write.
    """
    warehouse = Warehouse.for_run(spark, data_dir, output_dir)
    load_ladders(read_table(spark, data_dir, "ladder_fetches"), warehouse, size)
    return warehouse.read_players()


def leaderboard_rejects(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    size: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Return the rejected entry and reject reason for every rank gap in the landed leaderboards.

    The entries are written to the same quarantine table that a refresh uses, and read back from it.
    """
    verdicts = assess(
        repartition_for_parsing(read_table(spark, data_dir, "ladder_fetches")), size
    )
    quarantine = Warehouse.for_run(spark, data_dir, output_dir).quarantine(
        "ladder_fetches", _extract_rejects(verdicts)
    )
    entries = quarantine.read().filter("leaderboard_rank IS NOT NULL")
    return entries.select(
        "fetch_seq", "leaderboard_rank", "ladder_id", "puuid", "reject_reason"
    )


def ladder_response_verdicts(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    size: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Refresh the leaderboards and return the stored verdict for every landed ladder response.

    The verdict is ``usable`` (with the ``last_rank`` filled), ``empty``, ``all_rejected``, ``failed``, ``unreadable``
    or ``mistyped``. No bodies are parsed if the warehouse is up to date.
    """
    warehouse = Warehouse.for_run(spark, data_dir, output_dir)
    load_ladders(read_table(spark, data_dir, "ladder_fetches"), warehouse, size)
    stored_verdicts = _get_verdicts_table(warehouse).read().filter(col("size") == size)
    return stored_verdicts.groupBy("fetch_seq", "ladder_id").agg(
        expr(
            "coalesce(max(verdict) FILTER (WHERE leaderboard_rank IS NULL), 'all_rejected') AS verdict"
        ),
        expr("max(last_rank) AS last_rank"),
        expr("count(leaderboard_rank) AS rejected_entries"),
    )


@scratch_scope()
def load_ladders(
    records: DataFrame,
    warehouse: Warehouse,
    size: int = LEADERBOARD_SIZE,
    batch: BatchId | None = None,
) -> dict[str, int]:
    """Load ladder responses into the warehouse and return the counts. Reloading a response is a no-op.

    Every response is validated once, but only each ladder's latest usable response is converted to rows, unless
    ``batch`` is already committed to the ``players`` table.
    """
    verdicts_table = _get_verdicts_table(warehouse)
    verdicts, metrics = stage_with_metrics(
        _get_verdicts(records, verdicts_table, size),
        **_COUNT_AGGREGATES,
        new=Extent.sql("fetch_seq", "is_new"),
        rejects=Extent.sql("fetch_seq", "payload IS NOT NULL"),
        ladders=Extent.sql("ladder_id"),
    )

    def write_rejects_and_verdicts() -> None:
        # Write the verdicts last, so a failure between the two writes causes the responses to be revalidated.
        warehouse.quarantine(
            "ladder_fetches", _extract_rejects(verdicts), extent=metrics["rejects"]
        )
        new_verdicts = verdicts.filter("is_new").withColumn("size", lit(size))
        verdicts_table.append(
            new_verdicts.select(verdicts_table.initial.columns), extent=metrics["new"]
        )

    write_leaderboards = partial(
        _replace_leaderboards,
        warehouse.players,
        records,
        verdicts,
        metrics["ladders"],
        size,
        batch,
    )
    run_concurrently(warehouse.spark, write_rejects_and_verdicts, write_leaderboards)
    return log_counts(
        "leaderboard load", {name: metrics[name] for name in _COUNT_AGGREGATES}
    )


def assess(records: DataFrame, size: int = LEADERBOARD_SIZE) -> DataFrame:
    """Validate ladder responses, returning a ``verdict`` per response and one per rejected entry, with its rank.

    A response's verdict is ``usable`` (up to its ``last_rank``), ``empty`` or an error type. ``payload`` holds the text
    of an invalid body or rejected entry.
    """
    ladders = parse_ladders(records).withColumn(
        "unsound_body", expr("if(sound, NULL, body)")
    )
    is_rejected = isnotnull("reject_reason")
    verdicts = explode_ranked_entries(ladders, size, keep_empty=True).select(
        "fetch_seq",
        when(is_rejected, col("leaderboard_rank")).alias("leaderboard_rank"),
        "ladder_id",
        when(is_rejected, col("puuid")).alias("puuid"),
        expr(
            "coalesce(fault, reject_reason, if(leaderboard_rank IS NULL, 'empty', 'usable')) AS verdict"
        ),
        when(is_rejected, json_text(*ENTRY_COLUMNS))
        .otherwise(col("unsound_body"))
        .alias("payload"),
        when(~is_rejected, col("leaderboard_rank")).alias("last_rank"),
    )
    return verdicts.groupBy(verdicts.columns[:-1]).agg(
        expr("max(last_rank) AS last_rank")
    )


def get_pending_responses(verdicts: DataFrame, players: DataFrame) -> DataFrame:
    """Return each ladder's latest usable ``fetch_seq``, unless the stored leaderboard is the same or newer."""
    candidates = verdicts.filter("verdict = 'usable'").selectExpr(
        "ladder_id", "struct(fetch_seq, last_rank) AS offer"
    )
    loaded = players.selectExpr(
        "ladder_id", "struct(fetch_seq, leaderboard_rank AS last_rank) AS loaded"
    )
    combined = candidates.unionByName(
        loaded.filter("loaded.fetch_seq IS NOT NULL"), allowMissingColumns=True
    )
    latest = combined.groupBy("ladder_id").agg(
        expr("max(offer) AS offer"), expr("max(loaded) AS loaded")
    )
    is_pending = "offer IS NOT NULL AND (offer.fetch_seq < loaded.fetch_seq OR offer = loaded) IS NOT TRUE"
    return latest.filter(is_pending).select("ladder_id", "offer.fetch_seq")


def build_pending_leaderboards(
    records: DataFrame, pending: DataFrame, extent: Extent, size: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Build the ``players`` rows for the responses whose ``fetch_seq`` is in ``pending``.

    Prefiltered bodies are reduced to their top entries map-side, and only those rows are joined to the exact keys.
    This requires an inner join, because Spark would push a semi-join down to the raw bodies.
    """
    leaderboards = leaderboard_rows(
        parse_ladders(_prefilter_responses(records, pending, extent)), size
    ).distinct()
    return leaderboards.join(pending.select("fetch_seq"), "fetch_seq")


def _replace_leaderboards(
    players: RangedTable,
    records: DataFrame,
    verdicts: DataFrame,
    ladders: Extent,
    size: int,
    batch: BatchId | None,
) -> None:
    """Write all pending leaderboards in full, atomically. If none are pending, the table is left untouched."""
    pending = get_pending_responses(
        verdicts, players.near(verdicts.select("ladder_id"), ladders)
    )
    pending, metrics = stage_with_metrics(pending, extent=Extent.sql("fetch_seq"))
    leaderboards = build_pending_leaderboards(records, pending, metrics["extent"], size)
    if not players.exists():
        keys = pending.select(explode(array_repeat("ladder_id", size)))
        players.rewrite(
            keys,
            lambda imported: imported.join(
                pending, "ladder_id", "left_anti"
            ).unionByName(leaderboards),
            batch,
        )
    elif metrics["extent"].rows:
        players.append_staged(leaderboards, batch)


def _get_verdicts_table(warehouse: Warehouse) -> RangedTable:
    return warehouse.ranged("ladder_verdicts", "fetch_seq", _VERDICTS_SCHEMA)


def _get_verdicts(
    records: DataFrame, verdicts_table: RangedTable, size: int
) -> DataFrame:
    """Return the verdicts for ``records``. Those reused from the table have ``is_new`` false and no payload."""
    if not verdicts_table.exists():
        return assess(repartition_for_parsing(records), size).withColumn(
            "is_new", lit(True)
        )
    input_keys = records.select("fetch_seq")
    existing = (
        verdicts_table.near(input_keys)
        .filter(col("size") == size)
        .drop("size")
        .withColumn("is_new", lit(False))
    )
    new_keys, metrics = stage_with_metrics(
        input_keys.subtract(existing.select("fetch_seq")),
        extent=Extent.sql("fetch_seq"),
    )
    new_verdicts = assess(
        _prefilter_responses(records, new_keys, metrics["extent"]), size
    ).join(new_keys, "fetch_seq")
    reused_verdicts = existing.join(input_keys, "fetch_seq", "left_semi")
    return new_verdicts.withColumn("is_new", lit(True)).unionByName(
        reused_verdicts, allowMissingColumns=True
    )


def _prefilter_responses(
    records: DataFrame, keys: DataFrame, extent: Extent
) -> DataFrame:
    """Return the responses matching ``keys``, plus rare false positives. Files outside ``extent`` are pruned."""
    in_range = records.filter(col("fetch_seq").between(extent.low, extent.high))
    return repartition_for_parsing(
        likely_among(in_range, keys, ["fetch_seq"], extent.rows), source=records
    )


def _extract_rejects(verdicts: DataFrame) -> DataFrame:
    columns = [
        "fetch_seq",
        "leaderboard_rank",
        "ladder_id",
        "puuid",
        "verdict AS reject_reason",
        "payload",
    ]
    return verdicts.filter("payload IS NOT NULL").selectExpr(*columns)
