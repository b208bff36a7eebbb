"""Champion report breakdowns by patch, day and standing, plus additional metrics.

All windows run over pre-aggregated data, so each window partition holds one row per champion or per day.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, substring_index

from ladderworks.functions.rates import (
    kda,
    play_count_aggs,
    rollup_count_aggs,
    wilson_interval,
    win_rate,
)
from ladderworks.functions.times import utc_date
from ladderworks.operators.ladders import best_ranks, standing
from ladderworks.operators.matches import dedup_games
from ladderworks.operators.timeline import Timeline
from ladderworks.plans.champions.report import count_plays_and_wins
from ladderworks.schemas import COUNTERS
from ladderworks.sources.inputs import read_table, read_tables
from ladderworks.sources.scratch import checkpoint_rows

TIERS = 5


def champion_combat_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each champion's average kills, deaths and assists, KDA ratio and share of team kills."""
    return build_combat_report(read_table(spark, data_dir, "participant_stats"))


def champion_stats_by_patch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report champion stats per game patch and queue, with subtotals, to show the impact of balance changes.

    The fact table stores neither patch nor queue, so the report is built from each game's first landed document.
    """
    return build_patch_report(
        extract_plays(read_table(spark, data_dir, "match_fetches"))
    )


def champion_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each champion's plays and pick share per UTC play date, with rolling 7-day plays and win rate."""
    return build_daily_report(
        extract_plays(read_table(spark, data_dir, "match_fetches"))
    )


def champion_stats_by_standing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report champion picks and wins by standing: a ladder's top 20, other listed players and unlisted players."""
    return build_standing_report(
        *read_tables(spark, data_dir, "participant_stats", "players")
    )


def champion_tier_list(
    spark: SparkSession, data_dir: str, *, tiers: int = TIERS
) -> DataFrame:
    """Rank champions by win rate adjusted for sample size, and bucket them into equal-sized tiers."""
    return build_tier_list(read_table(spark, data_dir, "participant_stats"), tiers)


def build_combat_report(facts: DataFrame) -> DataFrame:
    """Compute combat metrics per champion from the rows that have an outcome and all three counters."""
    counter_sums = [F.sum(name).alias(name) for name in COUNTERS]
    totals = (
        facts.dropna(subset=["win", *COUNTERS])
        .groupBy("match_id", "win", "champion_name")
        .agg(expr("count(*) AS plays"), *counter_sums)
        .withColumn("team_kills", expr("sum(kills) OVER (PARTITION BY match_id, win)"))
        .filter("champion_name IS NOT NULL")
        .groupBy("champion_name")
        .agg(
            expr("sum(plays) AS play_count"),
            *counter_sums,
            expr("sum(double(plays) * team_kills) AS team_kills"),
        )
    )
    return totals.select(
        "champion_name",
        "play_count",
        *[expr(f"{name} / play_count AS avg_{name}") for name in COUNTERS],
        kda(*COUNTERS).alias("kda"),
        expr("try_divide(kills, team_kills) AS kill_share"),
    )


def extract_plays(records: DataFrame) -> DataFrame:
    """Explode each game's first document into one row per participant with a champion, including game metadata."""
    game_cols = ["started_at", "game_version", "queue_id"]
    plays = dedup_games(records).selectExpr(
        *game_cols, "inline(picks) AS (champion_name, win)"
    )
    return plays.filter("champion_name IS NOT NULL")


def build_patch_report(plays: DataFrame) -> DataFrame:
    """Count plays and wins at four grains. ``grain`` distinguishes subtotals from groups with a null patch or queue.

    Subtotals are rolled up from the finest grain, so the grouping sets do not expand the raw plays fourfold.
    """
    patch = substring_index("game_version", ".", 2).alias("patch")
    base_counts = plays.groupBy(patch, "queue_id", "champion_name").agg(
        *play_count_aggs()
    )
    grouping_sets = [
        ["champion_name", *columns]
        for columns in (["patch", "queue_id"], ["patch"], ["queue_id"], [])
    ]
    grain = expr(
        "array('patch_queue', 'patch', 'queue', 'all')[2 * grouping(patch) + grouping(queue_id)] AS grain"
    )
    totals = base_counts.groupingSets(
        grouping_sets, "patch", "queue_id", "champion_name"
    ).agg(grain, *rollup_count_aggs())
    return totals.select(
        "grain",
        "patch",
        "queue_id",
        "champion_name",
        "play_count",
        "win_count",
        win_rate(),
    )


def build_daily_report(plays: DataFrame) -> DataFrame:
    """Aggregate plays with a known start time per champion and day. The rolling window spans seven calendar days."""
    dated_plays = plays.filter("started_at IS NOT NULL")
    daily_counts = dated_plays.groupBy(
        "champion_name", utc_date("started_at").alias("play_date")
    ).agg(*play_count_aggs())
    window_7d = "OVER (PARTITION BY champion_name ORDER BY unix_date(play_date) RANGE 6 PRECEDING)"
    return daily_counts.selectExpr(
        "*",
        "play_count / sum(play_count) OVER (PARTITION BY play_date) AS pick_share",
        f"sum(play_count) {window_7d} AS plays_7d",
        f"100 * sum(win_count) {window_7d} / sum(play_count) {window_7d} AS win_rate_7d",
    )


def build_standing_report(facts: DataFrame, players: DataFrame) -> DataFrame:
    """Count plays and wins per standing and champion. Pre-aggregating per player limits join skew from active players."""
    player_counts = (
        facts.filter("champion_name IS NOT NULL")
        .groupBy("puuid", "champion_name")
        .agg(*play_count_aggs())
    )
    totals = (
        player_counts.join(best_ranks(players), "puuid", "left")
        .groupBy(standing().alias("standing"), "champion_name")
        .agg(*rollup_count_aggs(), expr("count(*) AS player_count"))
    )
    pick_share = expr(
        "play_count / sum(play_count) OVER (PARTITION BY standing) AS pick_share"
    )
    return totals.select(
        "standing",
        "champion_name",
        "play_count",
        "win_count",
        win_rate(),
        "player_count",
        pick_share,
    )


def build_tier_list(facts: DataFrame, tiers: int = TIERS) -> DataFrame:
    """Rank champions by ``rate_low``, the lower bound of the win rate's 95% Wilson interval. Tier 1 is the best.

    A champion that won its only game has a lower bound of 21%, so it does not top the list.
    """
    lower_bound, upper_bound = wilson_interval("win_count", "play_count")
    counts = count_plays_and_wins(facts.filter("champion_name IS NOT NULL"))
    bounds = checkpoint_rows(
        counts.withColumns({"rate_low": lower_bound, "rate_high": upper_bound})
    )
    champion_count = max(bounds.count(), 1)
    ranked = (
        Timeline.of(bounds, [], ["-rate_low", "champion_name"])
        .numbered("position")
        .rows
    )
    tier = f"int(ceil({tiers} * position / {champion_count})) AS tier"
    return ranked.selectExpr(*bounds.columns, "int(position) AS list_position", tier)
