"""Upsert logic for the fact table, keyed by match and player.

Name, champion and outcome are first-write-wins. Kills, deaths and assists are last-write-wins. Null is treated
as a value in both cases, so a correction can overwrite a counter with null.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnull, lit

from ladderworks.functions.constraints import participant_reject_reason
from ladderworks.schemas import COUNTERS, FACT_KEY, INSERT_ONLY_COLUMNS

# Columns that define the write order for match responses and for row batches.
RESPONSE_ORDER = ["fetch_seq", "participant_pos"]
BATCH_ORDER = ["row_seq"]

# An upsert can insert a new key, update its values, or update only its sequence numbers.
UPSERT_OUTCOMES = ["inserted", "corrected", "confirmed"]

_WRITTEN_ROW_STRUCT = (
    f"struct({', '.join(INSERT_ONLY_COLUMNS + COUNTERS)}, fetch_seq, first_seq)"
)


def accepted_rows(df: DataFrame) -> DataFrame:
    """Return the rows that pass validation."""
    return df.filter(isnull(participant_reject_reason()))


def rejected_rows(df: DataFrame) -> DataFrame:
    """Return the rows that fail validation, with their ``reject_reason``."""
    return df.withColumn("reject_reason", participant_reject_reason()).filter(
        "reject_reason IS NOT NULL"
    )


def collapse_writes(
    writes: DataFrame, order_by: list[str], *aggregates: str, apart: Sequence[str] = ()
) -> DataFrame:
    """Reduce each key's writes, ordered by ``order_by``, to one row with any extra ``aggregates`` (SQL expressions).

    ``apart`` lists additional grouping columns.
    """
    first_write = f"min(struct({', '.join(order_by + INSERT_ONLY_COLUMNS)})) AS first"
    last_write = f"max(struct({', '.join(order_by + COUNTERS)})) AS last"
    aggregated = writes.groupBy(*FACT_KEY, *apart).agg(
        *map(expr, [first_write, last_write, *aggregates])
    )
    value_cols = [f"first.{name}" for name in INSERT_ONLY_COLUMNS] + [
        f"last.{name}" for name in COUNTERS
    ]
    return aggregated.select(
        *FACT_KEY, *value_cols, *aggregated.drop(*FACT_KEY, "first", "last").columns
    )


def collapse_batches(batches: DataFrame) -> DataFrame:
    """Reduce valid batch rows to one change per key. Sequence numbers are null, as batches have no source response."""
    null_seq_cols = dict.fromkeys(
        ["fetch_seq", "first_seq"], expr("CAST(NULL AS BIGINT)")
    )
    return collapse_writes(accepted_rows(batches), BATCH_ORDER).withColumns(
        null_seq_cols
    )


def merge(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert net changes into the stored facts. New keys get null ``lp`` and ``ladder_rank``.

    When both sides come from responses, ``first_seq`` and ``fetch_seq`` determine the first and last write,
    regardless of load order. Each side has one row per key, so matching them takes a single shuffle with no skew.
    """
    return _apply_changes(_union_stored_and_changes(stored, changes)).drop("before")


def get_effective_writes(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the rows :func:`merge` adds or changes, with an ``effect`` from ``UPSERT_OUTCOMES``. Replays yield none."""
    is_unchanged = " AND ".join(
        f"before.{name} <=> {name}" for name in INSERT_ONLY_COLUMNS + COUNTERS
    )
    effect = expr(
        f"CASE WHEN before IS NULL THEN 'inserted' WHEN {is_unchanged} THEN 'confirmed' ELSE 'corrected' END"
    )
    writes = _apply_changes(_union_stored_and_changes(stored, changes)).filter(
        f"before IS DISTINCT FROM {_WRITTEN_ROW_STRUCT}"
    )
    return writes.withColumn("effect", effect).drop("before")


def as_inserts(changes: DataFrame) -> DataFrame:
    """Mark net changes as inserts: a shuffle-free :func:`get_effective_writes` for keys known to be new."""
    null_cols = ["CAST(NULL AS INT) AS lp", "CAST(NULL AS INT) AS ladder_rank"]
    columns = [
        *FACT_KEY,
        *INSERT_ONLY_COLUMNS,
        *COUNTERS,
        *null_cols,
        "fetch_seq",
        "first_seq",
    ]
    return changes.selectExpr(*columns, "'inserted' AS effect")


def _union_stored_and_changes(stored: DataFrame, changes: DataFrame) -> DataFrame:
    existing = stored.withColumn("is_new", lit(False))
    incoming = changes.withColumn("is_new", lit(True))
    return existing.unionByName(incoming, allowMissingColumns=True)


def _apply_changes(combined: DataFrame) -> DataFrame:
    """Return one merged row per key, with its previously stored values in ``before`` (null for new keys)."""
    key_window = f"OVER (PARTITION BY {', '.join(FACT_KEY)} ORDER BY is_new)"
    paired = combined.selectExpr(
        "*",
        f"lead({_WRITTEN_ROW_STRUCT}) {key_window} AS change",
        f"lag(is_new) {key_window} IS NULL AS is_first",
    )
    is_latest_write = (
        "change IS NOT NULL AND (change.fetch_seq < fetch_seq) IS NOT TRUE"
    )
    is_earliest_write = "change.first_seq < first_seq"
    return paired.filter("is_first").selectExpr(
        *FACT_KEY,
        *[
            f"if({is_earliest_write}, change.{name}, {name}) AS {name}"
            for name in INSERT_ONLY_COLUMNS
        ],
        *[
            f"if({is_latest_write}, change.{name}, {name}) AS {name}"
            for name in COUNTERS
        ],
        "lp",
        "ladder_rank",
        "greatest(fetch_seq, change.fetch_seq) AS fetch_seq",
        f"if({is_earliest_write}, change.first_seq, first_seq) AS first_seq",
        f"if(is_new, NULL, {_WRITTEN_ROW_STRUCT}) AS before",
    )
