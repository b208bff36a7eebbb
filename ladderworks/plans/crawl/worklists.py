"""Reports on known match refs, the fetch backlog and polling gaps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_distinct, expr

from ladderworks.operators.histories import successful_fetches, explode_match_refs
from ladderworks.operators.ladders import best_ranks
from ladderworks.operators.matches import parse_matches
from ladderworks.operators.records import repartition_for_parsing, dedup_records
from ladderworks.operators.skew import skew_join
from ladderworks.operators.timeline import Timeline
from ladderworks.schemas import MATCHES_PER_SEED
from ladderworks.sources.inputs import read_table, read_tables
from ladderworks.sources.warehouse import Warehouse


def distinct_match_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every match ref found in any history, with the number of players and fetches that listed it."""
    return compute_ref_overlap(read_table(spark, data_dir, "history_fetches"))


def fetch_backlog(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Publish the listed matches for which no usable document has landed, so the fetcher can retry them.

    The loads skip failed fetches, so nothing else would trigger a retry. Returns the published backlog table.
    """
    backlog = find_unresolved_refs(
        *read_tables(spark, data_dir, "history_fetches", "match_fetches", "players")
    )
    return Warehouse.for_run(spark, data_dir, output_dir).publish(
        "fetch_backlog", backlog
    )


def history_gap_audit(
    spark: SparkSession, data_dir: str, *, window: int = MATCHES_PER_SEED
) -> DataFrame:
    """Find players polled too infrequently for a history of ``window`` matches, causing the load to miss some."""
    return find_poll_gaps(read_table(spark, data_dir, "history_fetches"), window)


def compute_ref_overlap(histories: DataFrame) -> DataFrame:
    """Count distinct players and fetches per ref.

    Duplicates are removed before the arrays are exploded, so only one distinct aggregate is needed.
    """
    listings = explode_match_refs(
        dedup_records(histories).withColumn("body", array_distinct("body"))
    )
    return listings.groupBy("match_ref").agg(
        expr("count(DISTINCT puuid) AS player_count"), expr("count(*) AS listing_count")
    )


def find_unresolved_refs(
    histories: DataFrame, records: DataFrame, players: DataFrame
) -> DataFrame:
    """Return the listed refs that lack a valid response with participants, and summarize their fetch attempts.

    ``best_rank`` is the best rank among the players who list the match, and serves as a priority.
    """
    listed_refs = (
        explode_match_refs(skew_join(histories, best_ranks(players), ["puuid"], "left"))
        .groupBy("match_ref")
        .agg(
            expr("min(fetched_at) AS first_listed_at"),
            expr("min(best_rank) AS best_rank"),
        )
    )
    attempts = (
        parse_matches(repartition_for_parsing(records))
        .selectExpr(
            "match_ref", "fetch_seq", "http_status", "size(participants) > 0 AS usable"
        )
        .groupBy("match_ref")
        .agg(
            expr("bool_or(usable) AS usable"),
            expr("count(DISTINCT fetch_seq) AS attempt_count"),
            expr("max_by(http_status, fetch_seq) AS last_status"),
        )
    )
    backlog = listed_refs.join(attempts, "match_ref", "left").filter(
        "usable IS NOT TRUE"
    )
    return backlog.drop("usable").fillna({"attempt_count": 0})


def find_poll_gaps(histories: DataFrame, window: int = MATCHES_PER_SEED) -> DataFrame:
    """Compare each successful poll of a player with the previous one by fetch time.

    ``possible_gap`` flags a full list that does not overlap the previous one, as matches may have been missed.
    """
    polls = successful_fetches(histories, window)
    deduped_polls = dedup_records(polls).withColumn(
        "refs", expr("array_except(body, array(NULL))")
    )
    timeline = Timeline.of(
        deduped_polls, ["puuid"], ["fetched_at", "fetch_seq"], outline=polls
    )
    with_previous = timeline.lag("previous", "struct(fetch_seq, fetched_at, refs)").rows
    return with_previous.filter("previous IS NOT NULL").selectExpr(
        "fetch_seq",
        "puuid",
        "previous.fetch_seq AS previous_seq",
        "(unix_micros(fetched_at) - unix_micros(previous.fetched_at)) DIV 1000000 AS seconds_between",
        "size(array_except(refs, previous.refs)) AS new_refs",
        f"size(body) = {window} AND NOT arrays_overlap(refs, previous.refs) AS possible_gap",
    )
