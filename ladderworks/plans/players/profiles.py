"""Queries for the player profile page."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from ladderworks.functions.names import latest_name
from ladderworks.functions.rates import kda, play_count_aggs, win_rate
from ladderworks.operators.ladders import best_ranks
from ladderworks.operators.timeline import Timeline
from ladderworks.schemas import COUNTERS, HISTORY_LENGTH
from ladderworks.sources.inputs import read_table, read_tables

TOP_CHAMPIONS = 3
FORM_WINDOW = 10


def player_lookup(
    spark: SparkSession, data_dir: str, *, puuid: str | None = None
) -> DataFrame:
    """Return a player's current name and all their stored matches.

    ``puuid`` defaults to the top-ranked player on the first ladder.
    """
    if puuid is None:
        top_player = (
            read_table(spark, data_dir, "players")
            .orderBy("ladder_id", "leaderboard_rank", "puuid")
            .first()
        )
        puuid = top_player.puuid if top_player else None
    return get_player_matches(read_table(spark, data_dir, "participant_stats"), puuid)


def recent_matches_per_player(
    spark: SparkSession, data_dir: str, *, count: int = HISTORY_LENGTH
) -> DataFrame:
    """Return each player's latest ``count`` matches from stored data, without calling the source API."""
    return get_latest_matches(read_table(spark, data_dir, "participant_stats"), count)


def player_detail_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored player's name, best rank, win record, counter totals, KDA and distinct champion count."""
    return compute_career_totals(
        *read_tables(spark, data_dir, "participant_stats", "players")
    )


def player_top_champions(
    spark: SparkSession, data_dir: str, *, count: int = TOP_CHAMPIONS
) -> DataFrame:
    """Return each player's ``count`` most played champions, with win rate and share of the player's games."""
    return get_top_champions(read_table(spark, data_dir, "participant_stats"), count)


def player_form(
    spark: SparkSession, data_dir: str, *, window: int = FORM_WINDOW
) -> DataFrame:
    """Return each player's streak and rolling stats over their last ``window`` matches, as of every match."""
    return compute_rolling_form(
        read_table(spark, data_dir, "participant_stats"), window
    )


def player_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's display name history, so that renamed players can still be found."""
    return build_name_history(read_table(spark, data_dir, "participant_stats"))


def get_player_matches(facts: DataFrame, puuid: str | None) -> DataFrame:
    """Return a player's rows, numbered newest first as ``recency``. The ID filter is pushed down to the scan."""
    matches = facts.filter(col("puuid") == lit(puuid))
    current_name = matches.agg(latest_name()).scalar().alias("current_name")
    numbered = Timeline.of(matches, ["puuid"], ["~match_id"]).numbered("recency").rows
    return numbered.select(
        "match_id", "puuid", current_name, "recency", "champion_name", "win", *COUNTERS
    )


def get_latest_matches(facts: DataFrame, count: int = HISTORY_LENGTH) -> DataFrame:
    """Return each player's latest ``count`` matches.

    Spark also applies the limit before the shuffle, so even a very active player shuffles only ``count`` rows per task.
    """
    recency = expr(
        "row_number() OVER (PARTITION BY puuid ORDER BY match_id DESC) AS recency"
    )
    return facts.select(
        "puuid", recency, "match_id", "champion_name", "win", *COUNTERS
    ).filter(f"recency <= {count}")


def compute_career_totals(facts: DataFrame, players: DataFrame) -> DataFrame:
    """Aggregate ``facts`` per player. Null counters count as 0; ``best_rank`` is null if not on a leaderboard."""
    total_cols = [f"total_{name}" for name in COUNTERS]
    career_stats = facts.groupBy("puuid").agg(
        latest_name().alias("summoner_name"),
        *play_count_aggs(),
        *[expr(f"coalesce(sum({name}), 0) AS total_{name}") for name in COUNTERS],
        expr("count(DISTINCT champion_name) AS champion_count"),
    )
    return career_stats.join(best_ranks(players), "puuid", "left").select(
        "puuid",
        "summoner_name",
        "best_rank",
        "play_count",
        "win_count",
        win_rate(),
        *total_cols,
        kda(*total_cols).alias("kda"),
        "champion_count",
    )


def get_top_champions(facts: DataFrame, count: int = TOP_CHAMPIONS) -> DataFrame:
    """Return each player's top ``count`` champions, ranked by plays, then wins, then name.

    Rows are pre-aggregated, so each window partition has one row per champion, however active the player is.
    """
    champion_stats = (
        facts.filter("champion_name IS NOT NULL")
        .groupBy("puuid", "champion_name")
        .agg(*play_count_aggs())
    )
    rank_sql = "row_number() OVER (PARTITION BY puuid ORDER BY play_count DESC, win_count DESC, champion_name)"
    return champion_stats.select(
        "puuid",
        expr(f"{rank_sql} AS pick_rank"),
        "champion_name",
        "play_count",
        "win_count",
        win_rate(),
        expr("play_count / sum(play_count) OVER (PARTITION BY puuid) AS play_share"),
    ).filter(f"pick_rank <= {count}")


def compute_rolling_form(facts: DataFrame, window: int = FORM_WINDOW) -> DataFrame:
    """Compute rolling stats per fact row. ``streak`` is positive for wins, negative for losses and reset by a null."""
    rolling_stats = Timeline.of(facts, ["puuid"], ["match_id"]).recent(
        window,
        run_of="win",
        plays="1",
        wins="if(win, 1, 0)",
        takedowns="bigint(coalesce(kills, 0)) + coalesce(assists, 0)",
        falls="coalesce(deaths, 0)",
    )
    return rolling_stats.rows.selectExpr(
        "puuid",
        "match_id",
        "int(plays) AS recent_plays",
        "int(wins) AS recent_wins",
        "takedowns / greatest(falls, 1) AS recent_kda",
        "CASE WHEN win THEN run_length WHEN NOT win THEN -run_length ELSE 0 END AS streak",
    )


def build_name_history(facts: DataFrame) -> DataFrame:
    """Return one row per run of a player's consecutive matches under one name, ignoring null and empty names."""
    timeline = Timeline.of(facts.filter("summoner_name <> ''"), ["puuid"], ["match_id"])
    with_run_ids = (
        timeline.marked_last("is_last").numbered_runs("name_no", "summoner_name").rows
    )
    return with_run_ids.groupBy(
        "puuid", expr("int(name_no) AS name_no"), "summoner_name"
    ).agg(
        expr("min(match_id) AS first_match_id"),
        expr("max(match_id) AS last_match_id"),
        expr("count(*) AS play_count"),
        expr("bool_or(is_last) AS is_current"),
    )
