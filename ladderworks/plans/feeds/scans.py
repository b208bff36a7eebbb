"""Scans that parse the landed responses into typed rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, size

from ladderworks.functions.documents import variant_value_or_null
from ladderworks.operators.counts import unpivot_counts, report_counts
from ladderworks.operators.histories import latest_histories, explode_match_refs
from ladderworks.operators.ladders import entry_values, parse_ladders, with_defaults
from ladderworks.operators.matches import outcome, parse_matches, participant_rows
from ladderworks.operators.records import (
    latest_per_key,
    repartition_for_parsing,
    dedup_records,
)
from ladderworks.schemas import HISTORY_LENGTH
from ladderworks.sources.inputs import read_table, read_tables
from ladderworks.sources.landing import Landing
from ladderworks.sources.scratch import checkpoint_rows, stage
from ladderworks.sources.warehouse import Warehouse


def ladder_entries_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every entry of every valid ladder response as a typed row, without ranking, truncating or filtering.

    Logs the counts of failed and invalid responses.
    """
    return parse_ladder_entries(read_table(spark, data_dir, "ladder_fetches"))


def match_history_scan(
    spark: SparkSession, data_dir: str, *, count: int = HISTORY_LENGTH
) -> DataFrame:
    """Return the ``count`` most recent match refs from each player's latest successful fetch, read via JSON Lines."""
    histories = latest_histories(
        _round_trip_json_lines(spark, data_dir, "history_fetches"), count
    )
    return explode_match_refs(histories).select(
        "puuid", "history_pos", "match_ref", "fetch_seq"
    )


def match_documents_scan(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Read the match responses via JSON Lines and report whether each is usable, with the reason if not.

    Bodies that are malformed or have type mismatches are quarantined with their raw text.
    """
    outcomes = checkpoint_rows(
        classify_match_responses(
            _round_trip_json_lines(spark, data_dir, "match_fetches")
        )
    )
    invalid = outcomes.dropna(subset="body").selectExpr(
        "fetch_seq", "match_ref", "outcome AS reject_reason", "body"
    )
    Warehouse.for_run(spark, data_dir, output_dir).quarantine(
        "match_documents", invalid
    )
    return outcomes.drop("body")


def flatten_participants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one unvalidated row per participant of every valid match response, in the loader's input schema."""
    return build_loader_rows(read_table(spark, data_dir, "match_fetches"))


def summoner_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every summoner id ever seen on a ladder to its account and player id."""
    return resolve_summoners(
        *read_tables(spark, data_dir, "ladder_fetches", "summoner_fetches")
    )


def parse_ladder_entries(records: DataFrame) -> DataFrame:
    """Parse entries, with defaults for missing keys. ``is_latest`` marks each ladder's latest non-empty response."""
    parsed = with_defaults(parse_ladders(repartition_for_parsing(records))).select(
        "fetch_seq", "ladder_id", "fault", "entries"
    )
    ladders = stage(dedup_records(parsed).withColumn("entry_count", size("entries")))
    skip_counts = ladders.selectExpr(
        "count_if(fault = 'failed') AS failed", "count_if(fault <> 'failed') AS unsound"
    )
    report_counts("ladder scan", unpivot_counts(skip_counts))

    nonempty = ladders.filter("entry_count > 0")
    latest = nonempty.groupBy("ladder_id").agg(expr("max(fetch_seq) AS fetch_seq"))
    return (
        nonempty.join(
            latest.selectExpr("fetch_seq", "true AS is_latest"), "fetch_seq", "left"
        )
        .selectExpr(
            "fetch_seq",
            "ladder_id",
            "is_latest",
            "posexplode(entries) AS (entry_pos, entry)",
        )
        .selectExpr(
            "fetch_seq",
            "entry_pos",
            "ladder_id",
            "entry.*",
            "is_latest IS TRUE AS is_latest",
        )
    )


def classify_match_responses(records: DataFrame) -> DataFrame:
    """Return one row per match response with its ``outcome``. ``body`` is kept only for invalid responses."""
    parsed = parse_matches(repartition_for_parsing(records)).withColumn(
        "outcome", outcome()
    )
    outcomes = parsed.selectExpr(
        "fetch_seq",
        "match_ref",
        "outcome",
        "match_id",
        "CASE outcome WHEN 'ok' THEN size(participants) WHEN 'no_participants' THEN 0 END AS participant_count",
        "if(sound, NULL, body) AS body",
    )
    return dedup_records(outcomes)


def build_loader_rows(records: DataFrame) -> DataFrame:
    """Return participant rows with ``lp`` and ``ladder_rank`` set to 0. Responses are deduplicated before exploding."""
    matches = dedup_records(parse_matches(repartition_for_parsing(records)))
    return participant_rows(matches).selectExpr("*", "0 AS lp", "0 AS ladder_rank")


def resolve_summoners(
    ladder_records: DataFrame, summoner_records: DataFrame
) -> DataFrame:
    """Left join each distinct summoner id to its latest fetched account. ``found`` indicates whether one exists."""
    raw_ids = entry_values(repartition_for_parsing(ladder_records), "summonerId")
    summoner_ids = (
        raw_ids.select(variant_value_or_null("value", "STRING").alias("summoner_id"))
        .dropna()
        .distinct()
    )
    accounts = latest_per_key(
        summoner_records.filter("body IS NOT NULL"), "summoner_id"
    )
    return summoner_ids.join(accounts, "summoner_id", "left").selectExpr(
        "summoner_id", "body IS NOT NULL AS found", "body.*"
    )


def _round_trip_json_lines(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Write a feed to a scratch landing area as JSON Lines, the fetchers' output format, and read it back."""
    landing = Landing.scratch(spark, "json")
    landing.deliver(feed, read_table(spark, data_dir, feed))
    return landing.read(feed)
