"""Match pages for a watchlist of players, looked up without a full scan of the fact table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ladderworks.operators.ladders import seeds
from ladderworks.operators.lookup import filter_by_keys
from ladderworks.operators.skew import skew_join
from ladderworks.plans.players.profiles import get_latest_matches
from ladderworks.schemas import HISTORY_LENGTH
from ladderworks.sources.inputs import read_table
from ladderworks.sources.scratch import stage

WATCHED_PER_LADDER = 3


def watchlist_matches(
    spark: SparkSession,
    data_dir: str,
    *,
    watchlist_path: str | None = None,
    count: int = HISTORY_LENGTH,
) -> DataFrame:
    """Return each watched player's latest ``count`` matches, with both teams' scores and their kill participation.

    ``watchlist_path`` is a text file with one ``puuid`` per line. Defaults to the top three players on each ladder.
    """
    if watchlist_path:
        watchlist = spark.read.text(watchlist_path).toDF("puuid")
    else:
        watchlist = seeds(read_table(spark, data_dir, "players"), WATCHED_PER_LADDER)
    return build_match_pages(
        read_table(spark, data_dir, "participant_stats"), watchlist, count
    )


def build_match_pages(
    facts: DataFrame, watchlist: DataFrame, count: int = HISTORY_LENGTH
) -> DataFrame:
    """Return :func:`get_latest_matches` for ``watchlist``, with ``team_size``, ``team_kills`` and ``opponent_kills``.

    ``kill_participation`` is (kills + assists) / team kills, or null if the team has no kills. Null counters count
    as 0. A row with a null outcome belongs to no team, so all four added columns are null.

    Runs two lookups that skip data in the published fact files: by player, using their Bloom filters, and by match,
    using their sort order.
    """
    recent_matches = stage(
        get_latest_matches(
            filter_by_keys(facts, watchlist.select("puuid"), "match_id"), count
        )
    )
    scores = compute_match_scores(
        filter_by_keys(facts, recent_matches.select("match_id"), "puuid")
    )
    pages = skew_join(recent_matches, scores, ["match_id"]).selectExpr(
        *recent_matches.columns,
        "CASE WHEN win THEN winners WHEN NOT win THEN losers END AS team_size",
        "CASE WHEN win THEN winner_kills WHEN NOT win THEN loser_kills END AS team_kills",
        "CASE WHEN win THEN loser_kills WHEN NOT win THEN winner_kills END AS opponent_kills",
    )
    takedowns_sql = "coalesce(kills, 0L) + coalesce(assists, 0L)"
    return pages.selectExpr(
        "*", f"try_divide({takedowns_sql}, team_kills) AS kill_participation"
    )


def compute_match_scores(facts: DataFrame) -> DataFrame:
    """Aggregate to one row per match, with each team's size and total kills."""
    return facts.groupBy("match_id").agg(
        expr("count_if(win) AS winners"),
        expr("count_if(NOT win) AS losers"),
        expr("coalesce(sum(kills) FILTER (WHERE win), 0) AS winner_kills"),
        expr("coalesce(sum(kills) FILTER (WHERE NOT win), 0) AS loser_kills"),
    )
