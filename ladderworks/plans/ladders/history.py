"""Ladder history, built from older responses that the stored leaderboards no longer reflect."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ladderworks.functions.times import utc_date
from ladderworks.operators.ladders import (
    holders,
    player_points,
    ranked_entries,
    filter_nonempty_ladders,
)
from ladderworks.operators.matches import dedup_games
from ladderworks.operators.records import dedup_records
from ladderworks.operators.timeline import Timeline
from ladderworks.schemas import LEADERBOARD_SIZE, PLAYER_KEY
from ladderworks.sources.inputs import read_table, read_tables
from ladderworks.sources.scratch import checkpoint_rows
from ladderworks.sources.warehouse import Warehouse


def leaderboard_rank_history(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    size: int = LEADERBOARD_SIZE,
) -> DataFrame:
    """Publish the intervals during which each player held a leaderboard rank, which refreshes do not retain.

    Returns the published history table.
    """
    rank_history = build_rank_history(
        read_table(spark, data_dir, "ladder_fetches"), size
    )
    return Warehouse.for_run(spark, data_dir, output_dir).publish(
        "leaderboard_history", rank_history
    )


def ladder_cutoff_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points needed for first place, the top 20 and the top 100 of a ladder at the end of each UTC day."""
    return compute_daily_cutoffs(read_table(spark, data_dir, "ladder_fetches"))


def standing_at_match_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each landed participant with their latest ladder points and rank at or before the match start."""
    return join_standings_as_of_start(
        *read_tables(spark, data_dir, "match_fetches", "ladder_fetches")
    )


def build_rank_history(records: DataFrame, size: int = LEADERBOARD_SIZE) -> DataFrame:
    """Return one row per run of consecutive leaderboard snapshots in which a player holds the same rank (SCD Type 2).

    Snapshots are ordered newest first for each ladder and rank, so the row preceding a run is the snapshot that
    ended it. ``to_seq`` and ``valid_to`` are null for runs that are still current.
    """
    snapshots = filter_nonempty_ladders(records).select(
        "ladder_id", "fetch_seq", "fetched_at", holders(size).alias("holders")
    )
    snapshots = checkpoint_rows(
        dedup_records(snapshots).filter("exists(holders, id -> id IS NOT NULL)")
    )
    rank_rows = snapshots.selectExpr(
        "*", f"explode(sequence(1, {size})) AS leaderboard_rank"
    ).selectExpr(
        "ladder_id",
        "leaderboard_rank",
        "get(holders, leaderboard_rank - 1) AS puuid",
        "~fetch_seq AS age",
        "struct(fetch_seq, fetched_at) AS board",
    )
    timeline = Timeline.of(rank_rows, ["ladder_id", "leaderboard_rank"], ["age"])
    with_run_numbers = (
        timeline.lag("next_board", "board").numbered_runs("run_no", "puuid").rows
    )
    return (
        with_run_numbers.filter("puuid IS NOT NULL")
        .groupBy("ladder_id", "leaderboard_rank", "run_no", "puuid")
        .agg(
            expr("min(board.fetch_seq) AS from_seq"),
            expr("max_by(board.fetched_at, age) AS valid_from"),
            expr("min_by(next_board.fetch_seq, age) AS to_seq"),
            expr("min_by(next_board.fetched_at, age) AS valid_to"),
            expr("count(*) AS snapshot_count"),
        )
        .select(
            *PLAYER_KEY,
            "from_seq",
            "leaderboard_rank",
            "valid_from",
            "to_seq",
            "valid_to",
            "snapshot_count",
        )
    )


def compute_daily_cutoffs(records: DataFrame) -> DataFrame:
    """Compute the point cutoffs from each ladder's last snapshot of the day.

    Each snapshot is reduced to five statistics before the shuffle.
    """
    points_expr = (
        "sort_array(transform(entries, e -> coalesce(e.league_points, 0)), false)"
    )
    cutoffs_expr = """struct(
        size(points) AS entry_count,
        points[0] AS top_points,
        get(points, 19) AS points_at_20,
        get(points, 99) AS points_at_100,
        (double(points[(size(points) - 1) DIV 2]) + points[size(points) DIV 2]) / 2 AS median_points
    )"""
    return (
        filter_nonempty_ladders(records)
        .withColumn("points", expr(points_expr))
        .withColumn("cutoffs", expr(cutoffs_expr))
        .groupBy("ladder_id", utc_date("fetched_at").alias("fetch_date"))
        .agg(expr("max_by(cutoffs, struct(fetched_at, fetch_seq)) AS cutoffs"))
        .select("ladder_id", "fetch_date", "cutoffs.*")
    )


def join_standings_as_of_start(
    match_records: DataFrame, ladder_records: DataFrame
) -> DataFrame:
    """Perform an as-of join of each game's players with their ladder entries.

    Standings and games are unioned into one timeline per player, and each game takes the latest preceding standing,
    so the cost grows with the sum of the row counts rather than their product. Timestamp ties are broken by the
    later response, then by the better rank within a response.
    """
    games = dedup_games(match_records).filter("started_at IS NOT NULL")
    plays = games.selectExpr("explode(puuids) AS puuid", "started_at AS at", "match_id")

    ranked = filter_nonempty_ladders(ladder_records).withColumn(
        "entries", player_points(ranked_entries())
    )
    standings = (
        dedup_records(ranked)
        .selectExpr("*", "posexplode(entries) AS (place, entry)")
        .filter("entry.puuid IS NOT NULL")
        .selectExpr(
            "entry.puuid",
            "fetched_at AS at",
            "struct(fetched_at, fetch_seq, -place AS height, ladder_id, entry.league_points) AS sighting",
        )
    )
    # Standings have a null match_id, so they sort before games with the same timestamp.
    events = checkpoint_rows(plays.unionByName(standings, allowMissingColumns=True))
    with_standings = (
        Timeline.of(events, ["puuid"], ["at", "match_id"])
        .max_before(seen="sighting")
        .rows
    )
    return with_standings.filter("match_id IS NOT NULL").selectExpr(
        "match_id",
        "puuid",
        "at AS started_at",
        "seen.ladder_id",
        "seen.league_points AS lp",
        "1 - seen.height AS ladder_rank",
        "seen.fetched_at AS seen_at",
    )
