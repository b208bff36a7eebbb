"""Play style clustering with k-means."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, lit

from ladderworks.schemas import COUNTERS
from ladderworks.session import run_concurrently
from ladderworks.sources.inputs import read_table
from ladderworks.sources.scratch import checkpoint_rows

# K-means has converged when no centroid moves by more than this many standard deviations.
_CONVERGENCE_TOLERANCE = 0.002


def player_style_clusters(
    spark: SparkSession, data_dir: str, *, styles: int = 5, min_plays: int = 10
) -> DataFrame:
    """Cluster regular players into play styles by their average kills, deaths and assists."""
    return cluster_styles(
        read_table(spark, data_dir, "participant_stats"), styles, min_plays
    )


def cluster_styles(
    facts: DataFrame, styles: int, min_plays: int, num_inits: int = 4
) -> DataFrame:
    """Assign a ``style_id`` to each player with at least ``min_plays`` rows where all three counters are non-null.

    Features are standardized so that they carry equal weight. K-means can converge to a poor local optimum, so it
    runs with ``num_inits`` different seeds and the lowest-cost model is used.
    """
    feature_cols = [f"avg_{name}" for name in COUNTERS]
    players = checkpoint_rows(
        facts.dropna(subset=COUNTERS)
        .groupBy("puuid")
        .agg(
            expr("count(*) AS play_count"),
            *[expr(f"avg({name}) AS avg_{name}") for name in COUNTERS],
        )
        .filter(f"play_count >= {min_plays}")
    )
    stats = players.selectExpr(
        [f"struct(avg({name}), stddev_pop({name}))" for name in feature_cols]
    ).first()
    scaled_cols = [
        (col(name) - mean) / stddev
        for name, (mean, stddev) in zip(feature_cols, stats)
        if stddev
    ]
    if not scaled_cols:
        return players.withColumn("style_id", lit(0))

    features = players.withColumn("features", array_to_vector(array(*scaled_cols)))
    # Unlike the block solver, the row solver handles fewer distinct points than clusters.
    kmeans = KMeans(
        k=styles,
        maxIter=2**31 - 1,
        tol=_CONVERGENCE_TOLERANCE,
        solver="row",
        predictionCol="style_id",
    )
    fit_fns = [
        partial(kmeans.copy({kmeans.seed: seed}).fit, features)
        for seed in range(num_inits)
    ]
    models = run_concurrently(facts.sparkSession, *fit_fns)
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(features)
        .drop("features")
    )
