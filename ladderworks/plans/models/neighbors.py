"""Nearest-neighbor search for players with similar champion pools."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, xxhash64

from ladderworks.operators.neighbors import nearest_neighbors
from ladderworks.sources.inputs import read_table


def similar_players(
    spark: SparkSession,
    data_dir: str,
    *,
    count: int = 5,
    min_plays: int = 10,
    block: int = 512,
    quality: float = 0.97,
) -> DataFrame:
    """Find the ``count`` nearest neighbors by champion pool for each player with at least ``min_plays`` plays.

    ``similarity`` is the exact cosine similarity of per-champion play counts. The search is approximate: it runs until,
    on a sample, the neighbors found are at least ``quality`` times as similar as the true nearest neighbors.
    """
    vectors = build_champion_vectors(
        read_table(spark, data_dir, "participant_stats"), min_plays
    )
    neighbors = nearest_neighbors(vectors, count, block, quality)
    return neighbors.selectExpr(
        "id AS puuid", "neighbor_rank", "neighbor AS neighbor_puuid", "similarity"
    )


def build_champion_vectors(facts: DataFrame, min_plays: int) -> DataFrame:
    """Build a sparse vector of per-champion play counts for each player with at least ``min_plays`` plays."""
    return (
        facts.filter("champion_name IS NOT NULL")
        .groupBy("puuid", xxhash64("champion_name").alias("champion"))
        .agg(expr("count(*) AS plays"))
        .groupBy("puuid")
        .agg(
            expr("collect_list(struct(champion, plays)) AS pool"),
            expr("sum(plays) AS play_count"),
        )
        .filter(f"play_count >= {min_plays}")
        .selectExpr(
            "puuid AS id", "pool.champion AS dimensions", "pool.plays AS weights"
        )
    )
