"""The match selection steps of the match load, each exposed as a separate query."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, isnotnull

from ladderworks.operators.histories import distinct_refs, match_refs_for_players
from ladderworks.operators.ladders import seed_rows, seeds
from ladderworks.operators.matches import filter_by_refs, parse_matches
from ladderworks.operators.records import dedup_records
from ladderworks.schemas import MATCHES_PER_SEED, SEEDS_PER_LADDER
from ladderworks.sources.inputs import read_table, read_tables
from ladderworks.sources.scratch import stage


def seed_players(
    spark: SparkSession, data_dir: str, *, seeds_per_ladder: int = SEEDS_PER_LADDER
) -> DataFrame:
    """Return the top players of each stored leaderboard, whose histories the fetcher should poll."""
    top_players = seed_rows(read_table(spark, data_dir, "players"), seeds_per_ladder)
    return top_players.select("ladder_id", "seed_no", "puuid", "leaderboard_rank")


def seed_match_history(
    spark: SparkSession,
    data_dir: str,
    *,
    seeds_per_ladder: int = SEEDS_PER_LADDER,
    matches_per_seed: int = MATCHES_PER_SEED,
) -> DataFrame:
    """Return each seed player's recent matches, showing which seeds bring a match into the load."""
    players, histories = read_tables(spark, data_dir, "players", "history_fetches")
    listings = match_refs_for_players(
        histories, seeds(players, seeds_per_ladder), matches_per_seed
    )
    return listings.select("puuid", "history_pos", "match_ref", "fetch_seq")


def seed_match_worklist(
    spark: SparkSession,
    data_dir: str,
    *,
    seeds_per_ladder: int = SEEDS_PER_LADDER,
    matches_per_seed: int = MATCHES_PER_SEED,
) -> DataFrame:
    """Return the matches selected for the next match load, and whether a document has landed for each."""
    listings = seed_match_history(
        spark,
        data_dir,
        seeds_per_ladder=seeds_per_ladder,
        matches_per_seed=matches_per_seed,
    )
    return build_worklist(listings, read_table(spark, data_dir, "match_fetches"))


def selected_match_documents(
    spark: SparkSession,
    data_dir: str,
    *,
    seeds_per_ladder: int = SEEDS_PER_LADDER,
    matches_per_seed: int = MATCHES_PER_SEED,
) -> DataFrame:
    """Return the valid documents that the match load reads, with game metadata not stored in the fact table."""
    listings = seed_match_history(
        spark,
        data_dir,
        seeds_per_ladder=seeds_per_ladder,
        matches_per_seed=matches_per_seed,
    )
    return get_listed_documents(listings, read_table(spark, data_dir, "match_fetches"))


def build_worklist(listings: DataFrame, records: DataFrame) -> DataFrame:
    """Return each listed ref with its best response's ``state``: ``ready``, ``unsound``, ``failed`` or ``missing``."""
    target_refs = stage(
        listings.groupBy("match_ref").agg(expr("count(DISTINCT puuid) AS seed_count"))
    )
    responses = parse_matches(filter_by_refs(records, target_refs)).withColumn(
        "has_body", isnotnull("body")
    )
    state_expr = "CASE WHEN bool_or(sound) THEN 'ready' WHEN bool_or(has_body) THEN 'unsound' ELSE 'failed' END AS state"
    states = responses.groupBy("match_ref").agg(expr(state_expr))
    return target_refs.join(states, "match_ref", "left").fillna({"state": "missing"})


def get_listed_documents(listings: DataFrame, records: DataFrame) -> DataFrame:
    """Return one row per valid response for a listed ref, including refetches."""
    documents = parse_matches(filter_by_refs(records, distinct_refs(listings))).filter(
        "sound"
    )
    metadata_cols = [
        "match_id",
        "started_at",
        "duration_seconds",
        "game_version",
        "queue_id",
    ]
    participant_count_expr = (
        "coalesce(array_size(participants), 0) AS participant_count"
    )
    return dedup_records(
        documents.selectExpr(
            "fetch_seq", "match_ref", *metadata_cols, participant_count_expr
        )
    )
