"""Current standings from the latest ladder responses, including detail beyond the stored top 100."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from ladderworks.operators.ladders import (
    has_leaderboard,
    explode_ranked_entries,
    player_points,
    filter_nonempty_ladders,
)
from ladderworks.operators.records import latest_per_key
from ladderworks.operators.skew import skew_join
from ladderworks.operators.timeline import Timeline
from ladderworks.schemas import LEADERBOARD_SIZE, PLAYER_KEY
from ladderworks.sources.inputs import read_table, read_tables
from ladderworks.sources.scratch import checkpoint_rows


def leaderboard_top_k(
    spark: SparkSession, data_dir: str, *, size: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Return the top ``size`` entries of each ladder's latest non-empty response, as received from the source.

    Unlike the stored leaderboard, the result has no rank gaps: invalid entries appear with their ``reject_reason``.
    """
    return get_top_entries(read_table(spark, data_dir, "ladder_fetches"), size)


def overall_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all players across all current ladders by their best entry, with no size limit."""
    return compute_overall_ranking(read_table(spark, data_dir, "ladder_fetches"))


def leaderboard_changes(
    spark: SparkSession, data_dir: str, *, size: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Dry-run the leaderboard refresh, reporting who would enter, leave or change rank, and their point changes."""
    return compute_rank_changes(
        *read_tables(spark, data_dir, "ladder_fetches", "players"), size
    )


def get_top_entries(records: DataFrame, size: int = LEADERBOARD_SIZE) -> DataFrame:
    """Return the top ``size`` entries of each ladder's latest non-empty response."""
    return explode_ranked_entries(
        latest_per_key(filter_nonempty_ladders(records), "ladder_id"), size
    ).selectExpr(
        "ladder_id",
        "leaderboard_rank",
        "puuid",
        "coalesce(league_points, 0) AS league_points",
        "reject_reason",
    )


def compute_overall_ranking(records: DataFrame) -> DataFrame:
    """Rank players by points, then ladder, then entry position, numbering ranges of that order in parallel.

    ``top_percent`` is the percentage of players with at least as many points.
    """
    latest = latest_per_key(
        filter_nonempty_ladders(records).withColumn("entries", player_points()),
        "ladder_id",
    )
    entries = latest.selectExpr(
        "ladder_id", "posexplode(entries) AS (entry_pos, entry)"
    ).select("*", "entry.*")
    best_entry = expr(
        "min(struct(-bigint(league_points) AS behind, ladder_id, entry_pos, league_points)) AS best"
    )
    players = checkpoint_rows(
        entries.filter("puuid IS NOT NULL")
        .groupBy("puuid")
        .agg(best_entry)
        .select("puuid", "best.*")
    )
    ranked = (
        Timeline.of(players, [], ["behind", "ladder_id", "entry_pos"])
        .numbered("overall_rank")
        .rows
    )

    last_ranks = checkpoint_rows(
        ranked.groupBy("league_points").agg(expr("max(overall_rank) AS last_rank"))
    )
    top_percent = (
        100 * col("last_rank") / last_ranks.selectExpr("max(last_rank)").scalar()
    )
    joined = skew_join(ranked, last_ranks, ["league_points"])
    return joined.select(
        "puuid",
        "ladder_id",
        "league_points",
        "overall_rank",
        top_percent.alias("top_percent"),
    )


def compute_rank_changes(
    records: DataFrame, players: DataFrame, size: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Compare each ladder's latest leaderboard with its stored one. Ladders without a new one are omitted."""
    valid_ladders = filter_nonempty_ladders(records).filter(has_leaderboard(size))
    entries = explode_ranked_entries(
        latest_per_key(valid_ladders, "ladder_id"), size
    ).filter("reject_reason IS NULL")
    new_ranks = checkpoint_rows(
        entries.selectExpr(
            *PLAYER_KEY,
            "leaderboard_rank AS new_rank",
            "coalesce(league_points, 0) AS new_points",
        )
    )
    old_ranks = skew_join(
        players, new_ranks.select("ladder_id").distinct(), ["ladder_id"], "left_semi"
    )
    movement_expr = """CASE
        WHEN leaderboard_rank IS NULL THEN 'entered'
        WHEN new_rank IS NULL THEN 'left'
        WHEN new_rank < leaderboard_rank THEN 'up'
        WHEN new_rank > leaderboard_rank THEN 'down'
        ELSE 'same'
    END AS movement"""
    return old_ranks.join(new_ranks, PLAYER_KEY, "full").selectExpr(
        *PLAYER_KEY,
        "leaderboard_rank AS old_rank",
        "new_rank",
        movement_expr,
        "bigint(new_points) - league_points AS points_change",
    )
