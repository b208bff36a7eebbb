"""Streaming jobs that populate the fetch queue and monitor the fetcher."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, expr, isnull, lit

from ladderworks.functions.times import utc_hour
from ladderworks.operators.histories import successful_fetches, explode_match_refs
from ladderworks.schemas import MATCHES_PER_SEED
from ladderworks.sources.landing import Landing
from ladderworks.sources.tables import BatchId
from ladderworks.sources.warehouse import Warehouse
from ladderworks.streaming.runner import (
    DELIVERIES,
    process_available_updates,
    replay_feeds,
)
from ladderworks.streaming.state import add_counts, emit_first_seen

_FEEDS = ["ladder_fetches", "history_fetches", "match_fetches", "summoner_fetches"]


def stream_new_match_ids(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    deliveries: int = DELIVERIES
) -> DataFrame:
    """Stream match histories, enqueue each match ref exactly once, and return the fetch queue."""
    warehouse = replay_feeds(
        follow_new_match_ids,
        ["history_fetches"],
        spark,
        data_dir,
        output_dir,
        deliveries,
    )
    return warehouse.table("fetch_queue").read()


def stream_fetch_health(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    deliveries: int = DELIVERIES
) -> DataFrame:
    """Stream all four feeds and count failed, throttled and unanswered fetches per feed and UTC hour."""
    return (
        replay_feeds(
            follow_fetch_health, _FEEDS, spark, data_dir, output_dir, deliveries
        )
        .table("fetch_health")
        .read()
    )


def stream_listing_to_document(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    deliveries: int = DELIVERIES
) -> DataFrame:
    """Stream the history and match feeds and measure each match's latency from first listing to document fetch."""
    feeds = ["history_fetches", "match_fetches"]
    latency_table = replay_feeds(
        follow_document_waits, feeds, spark, data_dir, output_dir, deliveries
    ).table("document_waits")
    return latency_table.read()


def follow_new_match_ids(
    landing: Landing, warehouse: Warehouse, count: int = MATCHES_PER_SEED
) -> None:
    """Append the first occurrence of each ref among players' latest ``count`` matches to ``fetch_queue``."""
    match_refs = explode_match_refs(
        successful_fetches(landing.stream("history_fetches"), count)
    )
    first_occurrence = expr(
        "min(struct(fetch_seq, history_pos, puuid, fetched_at)) AS first"
    )
    new_refs = emit_first_seen(match_refs, ["match_ref"], first_occurrence).select(
        "match_ref",
        "first.puuid",
        "first.fetch_seq",
        "first.fetched_at",
        "first.history_pos",
    )
    process_available_updates(
        new_refs,
        warehouse,
        "fetch_queue",
        warehouse.ranged("fetch_queue", "fetch_seq", new_refs.schema).append,
    )


def follow_fetch_health(landing: Landing, warehouse: Warehouse) -> None:
    """Add newly arrived records to the hourly counts in ``fetch_health``.

    The load jobs skip failed fetches, so use this table to detect outages and rate limiting.
    """
    health_table = warehouse.table("fetch_health")
    feed_streams = [
        landing.stream(feed).select(
            lit(feed.removesuffix("_fetches")).alias("feed"),
            "fetch_seq",
            utc_hour("fetched_at").alias("hour_start"),
            isnull("body").alias("failed"),
            "http_status",
        )
        for feed in _FEEDS
    ]
    fetches = reduce(DataFrame.unionByName, feed_streams)

    def update_hourly_counts(new_fetches: DataFrame, batch: BatchId) -> None:
        counts = new_fetches.groupBy("feed", "hour_start").agg(
            expr("count(*) AS fetch_count"),
            expr("count_if(failed) AS failed_count"),
            expr("count_if(http_status = 429) AS throttled_count"),
            expr("count_if(http_status IS NULL) AS unanswered_count"),
        )
        if health_table.exists():
            counts = add_counts(health_table.read(), counts, ["feed", "hour_start"])
        health_table.replace(
            counts.selectExpr("*", "failed_count / fetch_count AS failure_share"), batch
        )

    process_available_updates(
        emit_first_seen(fetches, fetches.columns),
        warehouse,
        "fetch_health",
        update_hourly_counts,
    )


def follow_document_waits(landing: Landing, warehouse: Warehouse) -> None:
    """Upsert each listed ref's first listing time and first successful fetch time into ``document_waits``.

    A stream-stream join would have to retain every listing indefinitely. Only the two earliest timestamps matter, so
    both streams are unioned into one aggregation, whose state is one small row per ref. It also tracks the batch that
    supplied each timestamp, so a ref that is merely listed or fetched again is not rewritten.
    """
    listings = explode_match_refs(landing.stream("history_fetches")).selectExpr(
        "match_ref", "fetched_at", "true AS lists"
    )
    documents = (
        landing.stream("match_fetches")
        .filter("body IS NOT NULL")
        .selectExpr("match_ref", "fetched_at", "false")
    )
    latencies = (
        listings.union(documents)
        .withColumn("batch_time", current_timestamp())
        .groupBy("match_ref")
        .agg(
            expr("min(if(lists, struct(fetched_at, batch_time), NULL)) AS listing"),
            expr("min(if(lists, NULL, struct(fetched_at, batch_time))) AS document"),
            expr("max(batch_time) AS this_batch"),
        )
        .filter(
            "listing IS NOT NULL AND this_batch IN (listing.batch_time, document.batch_time)"
        )
        .selectExpr(
            "match_ref",
            "listing.fetched_at AS listed_at",
            "document.fetched_at AS document_at",
        )
        .selectExpr(
            "*",
            "(unix_micros(document_at) - unix_micros(listed_at)) / 1000000 AS wait_seconds",
        )
    )
    latency_table = warehouse.ranged(
        "document_waits", "match_ref", latencies.schema, identity=["match_ref"]
    )
    process_available_updates(
        latencies, warehouse, "document_waits", latency_table.append
    )
