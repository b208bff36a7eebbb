"""Data quality checks for the fact table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ladderworks.operators.matches import parse_valid_games
from ladderworks.operators.records import latest_per_key
from ladderworks.operators.skew import skew_join
from ladderworks.schemas import COUNTERS, FACT_KEY, INSERT_ONLY_COLUMNS, TEAM_SIZE
from ladderworks.sources.inputs import read_table, read_tables
from ladderworks.sources.scratch import stage


def match_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the stored rows by match and flag incomplete or inconsistent matches."""
    return validate_matches(read_table(spark, data_dir, "participant_stats"))


def stored_landed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each stored match with its latest landed document, player by player.

    ``counters_differ`` is resolved by the next load. ``kept_differs`` persists, because an upsert preserves the stored
    name, champion and outcome.
    """
    return reconcile_facts(
        *read_tables(spark, data_dir, "participant_stats", "match_fetches")
    )


def validate_matches(facts: DataFrame) -> DataFrame:
    """Return one row per match with its counts and a ``verdict``: ``ok``, or the first failed check."""
    is_incomplete = " OR ".join(
        f"{name} IS NULL" for name in ["champion_name", *COUNTERS]
    )
    picks = facts.groupBy("match_id", "win", "champion_name").agg(
        expr("count(*) AS n"),
        expr("sum(kills) AS kills"),
        expr(f"count_if({is_incomplete}) AS incomplete"),
    )
    matches = picks.groupBy("match_id").agg(
        expr("sum(n) AS row_count"),
        expr("sum(if(win, n, 0)) AS winners"),
        expr("sum(if(NOT win, n, 0)) AS losers"),
        expr("sum(if(win IS NULL, n, 0)) AS undecided"),
        expr("coalesce(sum(kills), 0) AS total_kills"),
        expr("sum(incomplete) AS incomplete_rows"),
        expr("bool_or(n > 1 AND champion_name IS NOT NULL) AS has_repeat"),
    )
    verdict = f"""CASE
        WHEN row_count <> {2 * TEAM_SIZE} THEN 'odd_size'
        WHEN undecided > 0 THEN 'undecided'
        WHEN winners <> {TEAM_SIZE} THEN 'unbalanced'
        WHEN has_repeat THEN 'repeated_champion'
        WHEN incomplete_rows > 0 THEN 'incomplete'
        ELSE 'ok'
    END"""
    return matches.withColumn("verdict", expr(verdict)).drop("has_repeat")


def reconcile_facts(facts: DataFrame, records: DataFrame) -> DataFrame:
    """Return a ``finding`` and the ``differing_columns`` per player, for games that are both stored and landed."""
    games = latest_per_key(parse_valid_games(records), "match_id").select(
        "match_id", "participants"
    )
    games = stage(
        games.join(facts.select("match_id").distinct(), "match_id", "left_semi")
    )

    compare_cols = [*INSERT_ONLY_COLUMNS, *COUNTERS]
    values_struct = f"struct({', '.join(compare_cols)})"
    landed = (
        games.selectExpr(
            "match_id", "posexplode(participants) AS (position, participant)"
        )
        .select("match_id", "position", "participant.*")
        .filter("puuid IS NOT NULL")
        .groupBy(*FACT_KEY)
        .agg(expr(f"min_by({values_struct}, position) AS landed"))
    )
    stored = skew_join(facts, games.select("match_id"), ["match_id"], "left_semi")
    joined = stored.selectExpr(*FACT_KEY, f"{values_struct} AS stored").join(
        landed, FACT_KEY, "full"
    )

    diff_conditions = {
        name: f"stored.{name} IS DISTINCT FROM landed.{name}" for name in compare_cols
    }
    finding = f"""CASE
        WHEN landed IS NULL THEN 'only_stored'
        WHEN stored IS NULL THEN 'only_landed'
        WHEN {" OR ".join(diff_conditions[name] for name in INSERT_ONLY_COLUMNS)} THEN 'kept_differs'
        WHEN {" OR ".join(diff_conditions[name] for name in COUNTERS)} THEN 'counters_differ'
        ELSE 'equal'
    END AS finding"""
    diff_names = ", ".join(
        f"if({condition}, '{name}', NULL)"
        for name, condition in diff_conditions.items()
    )
    differing_columns = f"if(stored IS NULL OR landed IS NULL, NULL, concat_ws(',', {diff_names})) AS differing_columns"
    return joined.selectExpr(*FACT_KEY, finding, differing_columns)
