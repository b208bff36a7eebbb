"""Completeness checks for match collection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ladderworks.operators.ladders import filter_nonempty_ladders
from ladderworks.operators.matches import dedup_games
from ladderworks.operators.timeline import Timeline
from ladderworks.schemas import PLAYER_KEY
from ladderworks.sources.inputs import read_tables
from ladderworks.sources.scratch import checkpoint_rows


def collection_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each ladder player's collected game count with the wins and losses reported by the ladder.

    Low ``coverage`` means that a player's history is polled too infrequently, or not at all.
    """
    return compute_player_coverage(
        *read_tables(spark, data_dir, "ladder_fetches", "match_fetches")
    )


def compute_player_coverage(
    ladder_records: DataFrame, match_records: DataFrame
) -> DataFrame:
    """Compute coverage per ladder and player between the first and last observation, where their timestamps differ.

    Interval endpoints are unioned with the player's games, and a running count is taken at each endpoint. The cost
    therefore grows with the sum of intervals and games rather than their product.
    """
    games = dedup_games(match_records).filter("started_at IS NOT NULL")
    plays = games.selectExpr("explode(puuids) AS puuid", "started_at AS at")
    endpoints = _get_observation_spans(ladder_records).selectExpr(
        "*", "stack(2, first_seen_at, -1, last_seen_at, 1) AS (at, sign)"
    )
    # Plays have a null sign, so they sort before an endpoint with the same timestamp.
    events = checkpoint_rows(plays.unionByName(endpoints, allowMissingColumns=True))
    running_counts = (
        Timeline.of(events, ["puuid"], ["at", "sign"])
        .running_sum(games_so_far="int(sign IS NULL)")
        .rows
    )
    by_interval = running_counts.filter("sign IS NOT NULL").groupBy(
        *PLAYER_KEY, "first_seen_at", "last_seen_at", "ladder_games"
    )
    game_counts = by_interval.agg(expr("sum(sign * games_so_far) AS collected_games"))
    return game_counts.selectExpr(
        "*", "if(ladder_games > 0, collected_games / ladder_games, NULL) AS coverage"
    )


def _get_observation_spans(records: DataFrame) -> DataFrame:
    """Return the interval between each ladder player's first and last observation with non-null wins and losses.

    If a response has several such entries for a player, the first is used.
    """
    observations = (
        filter_nonempty_ladders(records)
        .selectExpr(
            "ladder_id",
            "fetched_at",
            "fetch_seq",
            "posexplode(entries) AS (position, entry)",
        )
        .selectExpr("*", "entry.puuid", "bigint(entry.wins) + entry.losses AS games")
        .dropna(subset=["puuid", "games"])
    )
    endpoints = observations.groupBy(PLAYER_KEY).agg(
        expr("min(struct(fetched_at, fetch_seq, position, games)) AS first"),
        expr("max(struct(fetched_at, fetch_seq, -position AS height, games)) AS last"),
    )
    return endpoints.filter("first.fetched_at <> last.fetched_at").selectExpr(
        *PLAYER_KEY,
        "first.fetched_at AS first_seen_at",
        "last.fetched_at AS last_seen_at",
        "last.games - first.games AS ladder_games",
    )
