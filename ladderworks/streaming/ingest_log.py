"""Streaming match ingestion with an audit log of each micro-batch's input and its changes to the fact table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ladderworks.operators.counts import log_counts
from ladderworks.operators.intake import COUNTS, Intake
from ladderworks.operators.records import repartition_for_parsing
from ladderworks.operators.upsert import UPSERT_OUTCOMES
from ladderworks.plans.loads.facts import plan_writes
from ladderworks.plans.loads.matches import quarantine_intake
from ladderworks.plans.loads.retention import batch_runs
from ladderworks.session import run_concurrently
from ladderworks.sources.inputs import read_table
from ladderworks.sources.landing import Landing
from ladderworks.sources.ranges import Extent, RangedTable
from ladderworks.sources.scratch import stage_with_metrics
from ladderworks.sources.tables import BatchId
from ladderworks.sources.warehouse import Warehouse
from ladderworks.streaming.runner import process_available

_EFFECT_COUNTS = {
    f"{outcome}_rows": f"count_if(effect = '{outcome}')" for outcome in UPSERT_OUTCOMES
}
_LOG_COLUMNS = [
    "batch_no",
    "responses",
    "first_seq",
    "last_seq",
    *COUNTS,
    *_EFFECT_COUNTS,
]


def stream_ingest_log(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    deliveries: int = 3,
) -> DataFrame:
    """Stream all match responses into the fact table in equally sized ``deliveries`` and return the ingest log."""
    warehouse = Warehouse.for_run(spark, data_dir, output_dir)
    landing = Landing(
        spark, f"{warehouse.root}/_replays/{follow_logged_matches.__name__}"
    )
    _, chunks = batch_runs(
        read_table(spark, data_dir, "match_fetches"),
        deliveries,
        "fetch_seq",
        "fetch_seq",
    )
    for records in chunks:
        landing.deliver("match_fetches", records)
        follow_logged_matches(landing, warehouse)
    return ingest_log(warehouse).read()


def follow_logged_matches(landing: Landing, warehouse: Warehouse) -> None:
    """Upsert all newly arrived match responses and append a row to ``ingest_log`` for each non-empty batch.

    Of a batch's ``loaded_rows`` (one per key), ``inserted_rows`` are new, ``corrected_rows`` update a stored value and
    ``confirmed_rows`` update only the sequence numbers. The rest are stale or duplicates, and are not written. All
    metrics are collected while the batch is staged, and each batch is logged exactly once, even across restarts.
    """
    process_available(
        landing.stream("match_fetches"),
        warehouse,
        "logged_matches",
        partial(_load_and_log, warehouse),
    )


def ingest_log(warehouse: Warehouse) -> RangedTable:
    return warehouse.ranged(
        "ingest_log", "batch_no", ", ".join(f"{name} BIGINT" for name in _LOG_COLUMNS)
    )


def _load_and_log(warehouse: Warehouse, records: DataFrame, batch: BatchId) -> None:
    intake = Intake.of(repartition_for_parsing(records))
    response_stats = intake.responses
    batch_no = batch.number + 1
    if not response_stats.rows:
        return
    upserts = plan_writes(intake.changes, intake.changed_matches, warehouse.facts)
    upserts, upsert_metrics = stage_with_metrics(
        upserts, dense=True, **_EFFECT_COUNTS, extent=Extent.sql("match_id")
    )
    key_stats = upsert_metrics.pop("extent")
    input_metrics = {
        "batch_no": batch_no,
        "responses": response_stats.rows,
        "first_seq": response_stats.low,
        "last_seq": response_stats.high,
    }
    metrics = log_counts("match stream", input_metrics | intake.counts | upsert_metrics)
    log_entry = warehouse.spark.range(1).select(
        [lit(metrics[name]).cast("long").alias(name) for name in _LOG_COLUMNS]
    )

    # Write the facts last: a batch retried after that write finds no changes, so it must already have been logged.
    run_concurrently(
        warehouse.spark,
        partial(quarantine_intake, intake, warehouse),
        partial(
            ingest_log(warehouse).append,
            log_entry,
            batch,
            Extent(1, batch_no, batch_no),
        ),
    )
    warehouse.facts.append(upserts.drop("effect"), extent=key_stats)
