"""Streaming versions of the load jobs and the champion report."""

from pyspark.sql import DataFrame, SparkSession

from ladderworks.functions.rates import win_rate
from ladderworks.operators.records import repartition_for_parsing
from ladderworks.operators.upsert import collapse_batches
from ladderworks.plans.champions.report import (
    build_champion_report,
    count_plays_and_wins,
    sort_by_play_count,
)
from ladderworks.plans.loads.leaderboards import load_ladders
from ladderworks.plans.loads.matches import load_matches
from ladderworks.schemas import FACT_KEY
from ladderworks.sources.landing import Landing
from ladderworks.sources.scratch import stage
from ladderworks.sources.tables import BatchId
from ladderworks.sources.warehouse import Warehouse
from ladderworks.streaming.runner import DELIVERIES, process_available, replay_feeds
from ladderworks.streaming.state import add_counts


def incremental_match_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    deliveries: int = DELIVERIES
) -> DataFrame:
    """Stream all match responses into the fact table, resuming between deliveries, and return the table."""
    return replay_feeds(
        follow_matches, ["match_fetches"], spark, data_dir, output_dir, deliveries
    ).read_facts()


def stream_leaderboard_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    deliveries: int = DELIVERIES
) -> DataFrame:
    """Stream all ladder responses into the stored leaderboards and return the ``players`` table."""
    return replay_feeds(
        follow_ladders, ["ladder_fetches"], spark, data_dir, output_dir, deliveries
    ).read_players()


def stream_champion_stats(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    deliveries: int = DELIVERIES
) -> DataFrame:
    """Update the champion report incrementally from streamed participant batches and return the final report."""
    warehouse = replay_feeds(
        follow_champion_stats,
        ["participant_batches"],
        spark,
        data_dir,
        output_dir,
        deliveries,
    )
    return sort_by_play_count(warehouse.table("champion_stats").read())


def follow_matches(landing: Landing, warehouse: Warehouse) -> None:
    """Upsert all newly arrived match responses, regardless of match age. The fact table is the only state."""
    stream = landing.stream("match_fetches")
    process_available(
        stream,
        warehouse,
        "matches",
        lambda records, _: load_matches(repartition_for_parsing(records), warehouse),
    )


def follow_ladders(landing: Landing, warehouse: Warehouse) -> None:
    """Overwrite the leaderboards of only those ladders for which a newer valid response has arrived."""
    process_available(
        landing.stream("ladder_fetches"),
        warehouse,
        "ladders",
        lambda records, _: load_ladders(records, warehouse),
    )


def follow_champion_stats(landing: Landing, warehouse: Warehouse) -> None:
    """Update ``champion_stats`` with the previously unseen keys in newly arrived participant batches.

    The report is initialized from the stored facts. Only a key's first write sets its champion and outcome, so counts
    only ever increase, and the only state needed is the set of keys already counted.
    """
    facts = warehouse.read_facts()
    report_table = warehouse.table(
        "champion_stats", initial=build_champion_report(facts)
    )
    counted_keys_table = warehouse.ranged(
        "champion_stats_keys", "match_id", facts.select(FACT_KEY)
    )

    def update_report(records: DataFrame, batch: BatchId) -> None:
        new_facts = stage(
            counted_keys_table.missing(
                collapse_batches(records).select(*FACT_KEY, "champion_name", "win"),
                FACT_KEY,
            )
        )
        totals = add_counts(
            report_table.read(), count_plays_and_wins(new_facts), ["champion_name"]
        )
        # Write the keys last, so a batch retried after a failure between the two writes finds the same new keys.
        report_table.replace(totals.select("*", win_rate()), batch)
        counted_keys_table.append(new_facts.select(FACT_KEY), batch)

    process_available(
        landing.stream("participant_batches"),
        warehouse,
        "champion_stats",
        update_report,
    )
