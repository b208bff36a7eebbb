"""Estimates from sketches: fixed-size summaries that are built per task and merged by Spark."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import explode, expr, hll_sketch_agg, lit, xxhash64

from ladderworks.functions.times import utc_date
from ladderworks.operators.matches import parse_matches, player_ids
from ladderworks.operators.records import repartition_for_parsing
from ladderworks.schemas import COUNTERS
from ladderworks.sources.inputs import read_table
from ladderworks.sources.warehouse import Warehouse

# 2^14 registers: at most 16 KB per sketch and a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# Quantiles have a relative rank error of at most 1/1000.
_QUANTILE_ACCURACY = 1000
# Top-k counts are accurate to about 1/4500 of the total row count.
_TRACKED_PLAYERS = 10_000
# Per-task sketches are first merged in this many groups, so that no single task has to merge them all.
_MERGE_GROUPS = 256


def approx_players_per_champion(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Estimate the number of distinct players per champion.

    The sketches are published as a table, which :func:`extend_player_sketches` can extend with later loads.
    """
    sketches = build_player_sketches(read_table(spark, data_dir, "participant_stats"))
    published = Warehouse.for_run(spark, data_dir, output_dir).publish(
        "champion_player_sketches", sketches
    )
    return published.selectExpr(
        "champion_name", "row_count", "hll_sketch_estimate(players) AS player_estimate"
    )


def approx_active_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, trailing 7-day and cumulative distinct players in landed matches, by UTC play date."""
    return estimate_active_players(read_table(spark, data_dir, "match_fetches"))


def approx_counter_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate kill, death and assist quantiles per champion, as benchmarks for individual performances."""
    return estimate_counter_quantiles(read_table(spark, data_dir, "participant_stats"))


def approx_busiest_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the player ids that account for at least 0.1% of the fact rows and therefore bias the reports."""
    return estimate_frequent_players(read_table(spark, data_dir, "participant_stats"))


def estimate_active_players(records: DataFrame) -> DataFrame:
    """Estimate active players per day. The windows process one sketch per day, regardless of match volume."""
    matches = parse_matches(repartition_for_parsing(records)).filter(
        "started_at IS NOT NULL"
    )
    activity = matches.select(
        utc_date("started_at").alias("play_date"), explode(player_ids()).alias("puuid")
    )
    daily_sketches = activity.groupBy("play_date").agg(_player_sketch_agg())
    return daily_sketches.selectExpr(
        "play_date",
        "hll_sketch_estimate(players) AS players_1d",
        *[
            f"hll_sketch_estimate(hll_union_agg(players) OVER (ORDER BY unix_date(play_date) RANGE {frame})) AS {name}"
            for name, frame in (
                ("players_7d", "6 PRECEDING"),
                ("players_to_date", "UNBOUNDED PRECEDING"),
            )
        ],
    )


def estimate_counter_quantiles(facts: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile per champion and counter, without interpolation."""
    summary_exprs = [
        f"struct('{name}' AS counter, count({name}) AS value_count, "
        f"percentile_approx({name}, array(0.5, 0.9, 0.99), {_QUANTILE_ACCURACY}) AS p)"
        for name in COUNTERS
    ]
    return (
        facts.filter("champion_name IS NOT NULL")
        .groupBy("champion_name")
        .agg(expr(f"array({', '.join(summary_exprs)}) AS summaries"))
        .selectExpr("champion_name", "inline(summaries)")
        .filter("value_count > 0")
        .selectExpr(
            "champion_name",
            "counter",
            "value_count",
            "p[0] AS p50",
            "p[1] AS p90",
            "p[2] AS p99",
        )
    )


def estimate_frequent_players(facts: DataFrame) -> DataFrame:
    """Return frequent player ids with their ``play_estimate``, using one scan that shuffles only sketches.

    The 0.075% threshold allows for sketch error: all players above 0.1% are included, and none below 0.05%.
    """
    partial_sketches = (
        facts.selectExpr(
            "puuid", f"spark_partition_id() % {_MERGE_GROUPS} AS merge_group"
        )
        .groupBy("merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(puuid, {_TRACKED_PLAYERS}) AS sketch"),
            expr("count(*) AS row_count"),
        )
    )
    # Group by a constant so that an empty table, which has no sketches to combine, produces no row.
    merged = partial_sketches.groupBy(lit(True)).agg(
        expr(f"approx_top_k_combine(sketch, {_TRACKED_PLAYERS}) AS sketch"),
        expr("sum(row_count) AS total_rows"),
    )
    top_k_expr = f"inline(approx_top_k_estimate(sketch, {_TRACKED_PLAYERS})) AS (puuid, play_estimate)"
    return merged.selectExpr(top_k_expr, "total_rows").filter(
        "play_estimate >= 0.00075 * total_rows"
    )


def build_player_sketches(facts: DataFrame) -> DataFrame:
    """Return each champion's ``row_count`` and an HLL sketch of its ``players``."""
    return facts.groupBy("champion_name").agg(
        expr("count(*) AS row_count"), _player_sketch_agg()
    )


def extend_player_sketches(sketches: DataFrame, new_facts: DataFrame) -> DataFrame:
    """Merge newly inserted fact rows into existing sketches, without rescanning earlier rows."""
    groups = sketches.unionByName(build_player_sketches(new_facts)).groupBy(
        "champion_name"
    )
    return groups.agg(
        expr("sum(row_count) AS row_count"), expr("hll_union_agg(players) AS players")
    )


def _player_sketch_agg() -> Column:
    # Hash the ids first because the HLL sketch ignores empty strings.
    return hll_sketch_agg(xxhash64("puuid"), _HLL_LG_CONFIG_K).alias("players")
