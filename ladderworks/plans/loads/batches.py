"""Batch load: upsert participant rows already flattened by other collectors, in ``row_seq`` order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ladderworks.operators.records import dedup_records
from ladderworks.operators.timeline import Timeline
from ladderworks.operators.upsert import (
    BATCH_ORDER,
    accepted_rows,
    collapse_batches,
    collapse_writes,
    rejected_rows,
)
from ladderworks.plans.loads.facts import apply_changes
from ladderworks.schemas import COUNTERS, FACT_KEY
from ladderworks.session import run_concurrently
from ladderworks.sources.inputs import read_table, read_tables
from ladderworks.sources.ranges import Extent
from ladderworks.sources.scratch import scratch_scope, stage_with_metrics
from ladderworks.sources.tables import BatchId, Table
from ladderworks.sources.warehouse import Warehouse

_COUNTER_STRUCT = f"struct({', '.join(COUNTERS)})"
_OLD_COUNTERS = [f"old.{name} AS old_{name}" for name in COUNTERS]


def participant_upsert(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Validate and upsert the pending rows: insert new keys and update only the counters of existing keys.

    Returns the fact table, read back after the write.
    """
    warehouse = Warehouse.for_run(spark, data_dir, output_dir)
    load_batches(read_table(spark, data_dir, "participant_batches"), warehouse)
    return warehouse.read_facts()


def participant_rejects(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Quarantine pending rows with a null key or over-length text, and return them with their reject reasons."""
    batches = read_table(spark, data_dir, "participant_batches")
    quarantine = quarantine_rejected_rows(
        batches, Warehouse.for_run(spark, data_dir, output_dir)
    )
    return quarantine.read().select("row_seq", "batch_id", *FACT_KEY, "reject_reason")


def collapse_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse the pending writes into one row per match and player, equivalent to applying them in order."""
    keyed_rows = read_table(spark, data_dir, "participant_batches").dropna(
        subset=FACT_KEY
    )
    return collapse_writes(
        keyed_rows, BATCH_ORDER, "count(DISTINCT row_seq) AS write_count"
    )


def upsert_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the batch load and return the planned action and counters for each existing or incoming key."""
    return plan_upsert_actions(
        *read_tables(spark, data_dir, "participant_batches", "participant_stats")
    )


def participant_change_log(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Log each insert and counter update in the pending rows, since the fact table keeps no change history.

    Run this before loading the rows. Writes that are already logged are skipped. Returns the full change log.
    """
    changes = build_change_log(
        *read_tables(spark, data_dir, "participant_batches", "participant_stats")
    )
    log = Warehouse.for_run(spark, data_dir, output_dir).ranged(
        "participant_changes", "row_seq", changes.schema
    )
    log.append_missing(changes)
    return log.read()


@scratch_scope()
def load_batches(
    batches: DataFrame, warehouse: Warehouse, batch: BatchId | None = None
) -> None:
    """Quarantine invalid rows and upsert the rest, unless ``batch`` is already committed to the fact table."""

    def upsert() -> None:
        changes, metrics = stage_with_metrics(
            collapse_batches(batches), extent=Extent.sql("match_id")
        )
        apply_changes(changes, metrics["extent"], warehouse, batch)

    run_concurrently(
        warehouse.spark, lambda: quarantine_rejected_rows(batches, warehouse), upsert
    )


def quarantine_rejected_rows(batches: DataFrame, warehouse: Warehouse) -> Table:
    """Write rejected rows to the quarantine table with all their columns and the reject reason."""
    return warehouse.quarantine(
        "participant_batches",
        dedup_records(rejected_rows(batches), "row_seq"),
        "row_seq",
    )


def plan_upsert_actions(batches: DataFrame, facts: DataFrame) -> DataFrame:
    """Return each key with its upsert ``action`` and its counters before and after the load."""
    existing = facts.selectExpr(*FACT_KEY, f"{_COUNTER_STRUCT} AS old")
    incoming = collapse_batches(batches).selectExpr(
        *FACT_KEY, f"{_COUNTER_STRUCT} AS new"
    )
    action = """CASE
        WHEN old IS NULL THEN 'insert'
        WHEN new IS NULL THEN 'untouched'
        WHEN old <=> new THEN 'unchanged'
        ELSE 'update'
    END AS action"""
    new_counters = [f"coalesce(new, old).{name} AS {name}" for name in COUNTERS]
    return existing.join(incoming, FACT_KEY, "full").selectExpr(
        *FACT_KEY, action, *_OLD_COUNTERS, *new_counters
    )


def build_change_log(batches: DataFrame, facts: DataFrame) -> DataFrame:
    """Return the valid writes that insert a key or update its counters, with the old and new counter values."""
    writes = accepted_rows(batches).selectExpr(
        *FACT_KEY, "row_seq", "batch_id", f"{_COUNTER_STRUCT} AS new"
    )
    # An existing row has a null row_seq, so it sorts first within its key and supplies the first write's lag value.
    existing = facts.join(writes.select(FACT_KEY).distinct(), FACT_KEY, "left_semi")
    existing = existing.selectExpr(*FACT_KEY, f"{_COUNTER_STRUCT} AS new")
    states = dedup_records(writes, "row_seq").unionByName(
        existing, allowMissingColumns=True
    )
    transitions = (
        Timeline.of(states, FACT_KEY, ["row_seq"], outline=writes)
        .lag("old", "new")
        .rows
    )
    return transitions.filter(
        "row_seq IS NOT NULL AND old IS DISTINCT FROM new"
    ).select(
        "row_seq",
        "batch_id",
        *FACT_KEY,
        expr("if(old IS NULL, 'insert', 'update') AS action"),
        *map(expr, _OLD_COUNTERS),
        "new.*",
    )
