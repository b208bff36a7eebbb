"""Load monitoring: per-run counts and summaries of quarantined records."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from ladderworks.operators.records import repartition_for_parsing
from ladderworks.plans.loads.batches import quarantine_rejected_rows
from ladderworks.plans.loads.leaderboards import load_ladders
from ladderworks.plans.loads.matches import load_matches, load_seeded_matches
from ladderworks.schemas import LEADERBOARD_SIZE, MATCHES_PER_SEED, SEEDS_PER_LADDER
from ladderworks.session import run_concurrently
from ladderworks.sources.inputs import read_tables
from ladderworks.sources.ranges import Extent
from ladderworks.sources.warehouse import Warehouse

_RUN_LOG_SCHEMA = "run_no BIGINT, step STRING, stage STRING, item_count BIGINT"

# Maps each quarantined feed to its record sequence column.
_RECORD_KEYS = {
    "ladder_fetches": "fetch_seq",
    "match_fetches": "fetch_seq",
    "participant_batches": "row_seq",
}


def refresh_run_log(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    size: int = LEADERBOARD_SIZE,
    seeds_per_ladder: int = SEEDS_PER_LADDER,
    matches_per_seed: int = MATCHES_PER_SEED,
) -> DataFrame:
    """Run the full refresh and append its counts to ``run_log``. They are observed metrics and need no extra pass.

    Returns the counts of all runs, each with its ``change`` from the previous run, which helps detect a sudden drop in
    documents or a spike in rejects.
    """
    warehouse = Warehouse.for_run(spark, data_dir, output_dir)
    ladders, histories, matches = read_tables(
        spark, data_dir, "ladder_fetches", "history_fetches", "match_fetches"
    )
    leaderboard_counts = load_ladders(ladders, warehouse, size)
    match_counts = load_seeded_matches(
        histories, matches, warehouse, seeds_per_ladder, matches_per_seed
    )
    runs = record_run(warehouse, leaderboards=leaderboard_counts, matches=match_counts)
    previous_count = "lag(item_count) OVER (PARTITION BY step, stage ORDER BY run_no)"
    return runs.selectExpr("*", f"item_count - {previous_count} AS change")


def quarantine_summary(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load all ladder and match responses, validate the pending rows, and summarize the quarantine by feed and reason.

    The first and last sequence numbers show whether an issue has just started or has already stopped.
    """
    warehouse = Warehouse.for_run(spark, data_dir, output_dir)
    ladders, matches, batches = read_tables(spark, data_dir, *_RECORD_KEYS)
    run_concurrently(
        spark,
        lambda: load_ladders(ladders, warehouse),
        lambda: load_matches(repartition_for_parsing(matches), warehouse),
        lambda: quarantine_rejected_rows(batches, warehouse),
    )
    return summarize_rejects(warehouse)


def record_run(warehouse: Warehouse, **step_counts: dict[str, int]) -> DataFrame:
    """Append each step's counts to ``run_log`` under the next ``run_no``, and return the full log."""
    log = warehouse.ranged("run_log", "run_no", _RUN_LOG_SCHEMA)
    run_no = (log.read().agg(F.max("run_no")).first()[0] or 0) + 1
    rows = [
        (run_no, step, *count)
        for step, counts in step_counts.items()
        for count in counts.items()
    ]
    log.append(
        warehouse.spark.createDataFrame(rows, _RUN_LOG_SCHEMA),
        extent=Extent(len(rows), run_no, run_no),
    )
    return log.read()


def summarize_rejects(warehouse: Warehouse) -> DataFrame:
    """Count quarantined rejects and their distinct source records per ``feed`` and ``reject_reason``."""
    rejects = [
        warehouse.table(f"quarantine/{feed}")
        .read()
        .selectExpr(f"'{feed}' AS feed", "reject_reason", f"{key} AS seq")
        for feed, key in _RECORD_KEYS.items()
    ]
    agg_exprs = ["count(*) AS reject_count", "count(DISTINCT seq) AS record_count"]
    agg_exprs += ["min(seq) AS first_seq", "max(seq) AS last_seq"]
    return (
        reduce(DataFrame.union, rejects)
        .groupBy("feed", "reject_reason")
        .agg(*map(expr, agg_exprs))
    )
