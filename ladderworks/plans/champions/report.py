"""The champion report: plays, wins and win rate per champion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collate, desc, expr, from_json, isnull

from ladderworks.functions.rates import format_percent, rollup_count_aggs, win_rate
from ladderworks.operators.counts import unpivot_counts, report_counts
from ladderworks.operators.intake import COUNTS, sift
from ladderworks.operators.records import repartition_for_parsing
from ladderworks.sources.inputs import read_table
from ladderworks.sources.scratch import checkpoint_rows
from ladderworks.sources.warehouse import Warehouse

# Maps report columns to the JSON keys that the web client expects.
CLIENT_KEYS = {
    "champion_name": "championName",
    "play_count": "playCount",
    "win_count": "winCount",
    "win_rate": "winRate",
}

# Rows with a null champion_name count toward wins but not plays, so their group has no win rate.
_COUNT_AGGREGATES = ["count(champion_name) AS play_count", "count_if(win) AS win_count"]


def champion_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return plays, wins and win rate per champion over the whole fact table, most played first."""
    return sort_by_play_count(
        build_champion_report(read_table(spark, data_dir, "participant_stats"))
    )


def champion_report_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the champion report with each win rate formatted for display, such as ``50.49%``."""
    return champion_stats(spark, data_dir).withColumn(
        "win_rate_label", format_percent("win_rate")
    )


def champion_report_export(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Publish the champion report for the web client as JSON Lines, most played first.

    Returns the rows read back from the export, each with its raw line in ``json_text``.
    """
    report = champion_stats(spark, data_dir).withColumnsRenamed(CLIENT_KEYS)
    export = Warehouse.for_run(spark, data_dir, output_dir).table(
        "exports/champion_stats", file_format="json"
    )
    export.replace(report)
    lines = spark.read.text(export.locations()).select(
        from_json("value", report.schema).alias("row"), "value"
    )
    return lines.selectExpr(
        *[f"row.{key} AS {name}" for name, key in CLIENT_KEYS.items()],
        "value AS json_text",
    )


def champion_stats_collated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the champion report grouped by case- and accent-insensitive name."""
    return sort_by_play_count(
        build_collated_report(read_table(spark, data_dir, "participant_stats"))
    )


def landed_champion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the champion report directly from the landed match responses, as if all had been loaded."""
    return sort_by_play_count(
        build_report_from_responses(read_table(spark, data_dir, "match_fetches"))
    )


def count_plays_and_wins(facts: DataFrame) -> DataFrame:
    """Aggregate ``play_count`` and ``win_count`` by exact ``champion_name``."""
    return facts.groupBy("champion_name").agg(*map(expr, _COUNT_AGGREGATES))


def build_champion_report(facts: DataFrame) -> DataFrame:
    """Return play counts, win counts and ``win_rate`` per champion, unsorted."""
    return count_plays_and_wins(facts).select("*", win_rate())


def build_collated_report(facts: DataFrame) -> DataFrame:
    """Build the report by collated name, labeling each group with its most played spelling and ``first_spelling``.

    Rows are pre-aggregated by exact spelling, so the expensive collation runs once per spelling instead of per row.
    """
    groups = count_plays_and_wins(facts).groupBy(
        collate("champion_name", "UNICODE_CI_AI").alias("collated")
    )
    totals = groups.agg(
        expr("min(champion_name) AS first_spelling"),
        expr(
            "max_by(champion_name, struct(play_count, champion_name)) AS champion_name"
        ),
        expr("count(champion_name) AS spelling_count"),
        *rollup_count_aggs(),
    )
    return totals.drop("collated").select("*", win_rate())


def build_report_from_responses(records: DataFrame) -> DataFrame:
    """Build the report from the first write of each key, and log counts of skipped responses and rejected rows."""
    count_exprs = [f"{aggregate} AS {name}" for name, aggregate in COUNTS.items()]
    groups = sift(repartition_for_parsing(records)).groupBy(
        isnull("note").alias("is_play"), "champion_name"
    )
    group_counts = checkpoint_rows(
        groups.agg(*map(expr, _COUNT_AGGREGATES + count_exprs))
    )
    totals = group_counts.selectExpr(
        [f"coalesce(sum({name}), 0) AS {name}" for name in COUNTS]
    )
    report_counts("landed champion report", unpivot_counts(totals))
    return group_counts.filter("is_play").select(
        "champion_name", "play_count", "win_count", win_rate()
    )


def sort_by_play_count(report: DataFrame) -> DataFrame:
    """Sort by descending play count for display, breaking ties by name so the order is deterministic."""
    return report.orderBy(desc("play_count"), "champion_name")
