"""Match load: upsert the recent matches of the top-ranked players into the fact table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ladderworks.operators.counts import unpivot_counts, log_counts, stage_counts
from ladderworks.operators.histories import Worklist
from ladderworks.operators.intake import Intake
from ladderworks.operators.ladders import seeds
from ladderworks.operators.records import repartition_for_parsing
from ladderworks.plans.loads.facts import apply_changes
from ladderworks.plans.loads.leaderboards import load_ladders
from ladderworks.schemas import (
    FACT_KEY,
    LEADERBOARD_SIZE,
    MATCHES_PER_SEED,
    SEEDS_PER_LADDER,
)
from ladderworks.session import run_concurrently
from ladderworks.sources.inputs import read_table, read_tables
from ladderworks.sources.scratch import scratch_scope
from ladderworks.sources.warehouse import Warehouse


def full_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    size: int = LEADERBOARD_SIZE,
    seeds_per_ladder: int = SEEDS_PER_LADDER,
    matches_per_seed: int = MATCHES_PER_SEED,
) -> DataFrame:
    """Refresh the leaderboards, then load the recent matches of their current top players.

    This is the main job. Both steps are atomic and idempotent, so it is safe to rerun after a failure at any
    point. Returns the fact table, read back after the write.
    """
    warehouse = Warehouse.for_run(spark, data_dir, output_dir)
    load_ladders(read_table(spark, data_dir, "ladder_fetches"), warehouse, size)
    return match_etl(
        spark,
        data_dir,
        output_dir=warehouse.root,
        seeds_per_ladder=seeds_per_ladder,
        matches_per_seed=matches_per_seed,
    )


def match_etl(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    seeds_per_ladder: int = SEEDS_PER_LADDER,
    matches_per_seed: int = MATCHES_PER_SEED,
) -> DataFrame:
    """Upsert all participants in the recent matches of each ladder's top stored players.

    Existing matches are reloaded, because a refetch may correct their counters. Returns the fact table, read back
    after the write.
    """
    warehouse = Warehouse.for_run(spark, data_dir, output_dir)
    histories = read_table(spark, data_dir, "history_fetches")
    records = read_table(spark, data_dir, "match_fetches")
    load_seeded_matches(
        histories, records, warehouse, seeds_per_ladder, matches_per_seed
    )
    return warehouse.read_facts()


def participant_table_rebuild(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the fact table from all landed match responses and publish it atomically."""
    warehouse = Warehouse.for_run(spark, data_dir, output_dir)
    with scratch_scope():
        intake = Intake.of(
            repartition_for_parsing(read_table(spark, data_dir, "match_fetches"))
        )
        facts = intake.changes.withColumns(
            {name: expr("CAST(NULL AS INT)") for name in ("lp", "ladder_rank")}
        )
        run_concurrently(
            spark,
            lambda: quarantine_intake(intake, warehouse),
            lambda: warehouse.facts.replace(facts),
        )
    return warehouse.read_facts()


def etl_run_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    seeds_per_ladder: int = SEEDS_PER_LADDER,
    matches_per_seed: int = MATCHES_PER_SEED,
) -> DataFrame:
    """Dry-run the match load and return the count at each stage, from stored players to new keys."""
    tables = read_tables(
        spark,
        data_dir,
        "players",
        "history_fetches",
        "match_fetches",
        "participant_stats",
    )
    return compute_load_funnel(*tables, seeds_per_ladder, matches_per_seed)


def compute_load_funnel(
    players: DataFrame,
    histories: DataFrame,
    records: DataFrame,
    facts: DataFrame,
    seeds_per_ladder: int = SEEDS_PER_LADDER,
    matches_per_seed: int = MATCHES_PER_SEED,
) -> DataFrame:
    """Return the ``item_count`` for each of the seeded load's eight stages."""
    worklist = Worklist.of(
        histories, seeds(players, seeds_per_ladder), matches_per_seed
    )
    intake = Intake.of(worklist.responses(records))
    counts = worklist.counts | {
        name: intake.counts[name]
        for name in ("documents", "participant_rows", "rejected_rows")
    }
    keys = intake.changes.join(
        facts.selectExpr(*FACT_KEY, "true AS is_stored"), FACT_KEY, "left"
    )
    count_exprs = [f"{count}L AS {name}" for name, count in counts.items()]
    counts_df = keys.selectExpr(
        *count_exprs,
        "count_if(is_stored IS NULL) AS new_keys",
        "count(is_stored) AS known_keys",
    )
    return stage_counts(players=players).union(unpivot_counts(counts_df))


@scratch_scope()
def load_seeded_matches(
    histories: DataFrame,
    records: DataFrame,
    warehouse: Warehouse,
    seeds_per_ladder: int = SEEDS_PER_LADDER,
    matches_per_seed: int = MATCHES_PER_SEED,
) -> dict[str, int]:
    """Load the match responses referenced by the top stored players' histories, and return the counts."""
    worklist = Worklist.of(
        histories, seeds(warehouse.read_players(), seeds_per_ladder), matches_per_seed
    )
    return load_matches(worklist.responses(records), warehouse, **worklist.counts)


@scratch_scope()
def load_matches(
    records: DataFrame, warehouse: Warehouse, **earlier_counts: int
) -> dict[str, int]:
    """Quarantine invalid records and upsert the rest. Log and return the counts, with ``earlier_counts`` first."""
    intake = Intake.of(records)
    store_intake(intake, warehouse)
    return log_counts("match load", earlier_counts | intake.counts)


def store_intake(intake: Intake, warehouse: Warehouse) -> None:
    """Quarantine the rejects and upsert the changes concurrently."""
    run_concurrently(
        warehouse.spark,
        lambda: quarantine_intake(intake, warehouse),
        lambda: apply_changes(intake.changes, intake.changed_matches, warehouse),
    )


def quarantine_intake(intake: Intake, warehouse: Warehouse) -> None:
    warehouse.quarantine(
        "match_fetches", intake.rejects, extent=intake.rejected_responses
    )
