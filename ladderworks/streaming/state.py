"""Helpers for stateful deduplication and running counts across micro-batches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, expr


def emit_first_seen(
    stream: DataFrame, key_cols: list[str], *aggregates: Column
) -> DataFrame:
    """In update mode, emit each key once, in the first batch that contains it, with that batch's ``aggregates``.

    ``dropDuplicates`` would keep an arbitrary row of that batch, and shuffle every duplicate of a key to one task. An
    aggregation controls which row is kept and combines duplicates map-side. It also re-emits a key each time it
    reappears, so the output is filtered to keys seen at only one batch timestamp.
    """
    timestamped = stream.withColumn("batch_time", current_timestamp())
    aggregated = timestamped.groupBy(key_cols).agg(
        *aggregates, expr("min(batch_time) = max(batch_time) AS is_new")
    )
    return aggregated.filter("is_new").drop("is_new")


def add_counts(
    totals: DataFrame, increments: DataFrame, key_cols: list[str]
) -> DataFrame:
    """Add the counts in ``increments`` to ``totals`` by key. Columns present only in ``totals`` are dropped."""
    combined = totals.select(increments.columns).union(increments)
    return combined.groupBy(key_cols).agg(
        *[
            F.sum(name).alias(name)
            for name in increments.columns
            if name not in key_cols
        ]
    )
