"""Estimates from samples."""

from pyspark.sql import DataFrame, SparkSession

from ladderworks.functions.rates import play_count_aggs
from ladderworks.sources.inputs import read_table


def sampled_champion_stats(
    spark: SparkSession, data_dir: str, *, one_in: int = 10
) -> DataFrame:
    """Estimate the champion report from a deterministic sample of one in ``one_in`` matches."""
    return build_sampled_report(
        read_table(spark, data_dir, "participant_stats"), one_in
    )


def build_sampled_report(facts: DataFrame, one_in: int) -> DataFrame:
    """Estimate champion stats, sampling by match id hash so every run selects the same complete matches."""
    sample = facts.filter(
        f"champion_name IS NOT NULL AND pmod(xxhash64(match_id), {one_in}) = 0"
    )
    sample_counts = sample.groupBy("champion_name").agg(*play_count_aggs())
    return sample_counts.selectExpr(
        "champion_name",
        "play_count AS sample_plays",
        "win_count AS sample_wins",
        f"{one_in} * play_count AS play_estimate",
        "100 * win_count / play_count AS win_rate_estimate",
    )
