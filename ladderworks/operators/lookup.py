"""Look up keys in a large table, using predicate pushdown or a semi-join depending on the number of keys."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ladderworks.operators.skew import among
from ladderworks.sources.scratch import stage_with_metrics

# Session config: the maximum number of lookup keys to push down to the file scan.
MAX_PUSHED_KEYS_CONF = "spark.ladderworks.maxPushedKeys"
_DEFAULT_MAX_PUSHED_KEYS = 1_000


def filter_by_keys(df: DataFrame, keys_df: DataFrame, salt_col: str) -> DataFrame:
    """Return the rows of ``df`` that match the single-column ``keys_df``. Null and duplicate keys are ignored.

    A small key set is pushed down as a scan filter, so Parquet skips row groups whose min/max statistics, dictionary
    or Bloom filter exclude every key. A large key set would hit nearly every row group, so it is semi-joined instead,
    with hot keys salted by ``salt_col``. Both strategies return the same result.
    """
    (key_col,) = keys_df.columns
    keys_df, metrics = stage_with_metrics(keys_df.dropna().distinct(), count="count(*)")
    if metrics["count"] > int(
        df.sparkSession.conf.get(MAX_PUSHED_KEYS_CONF, str(_DEFAULT_MAX_PUSHED_KEYS))
    ):
        return among(df, keys_df, [key_col], salt_col, metrics["count"]).select(
            df.columns
        )
    return df.filter(col(key_col).isin([key for (key,) in keys_df.collect()]))
