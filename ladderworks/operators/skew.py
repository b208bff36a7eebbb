"""Hot key detection and skew-aware joins.

Skew arises because bots share one player id, stuck matches are fetched repeatedly, and one ladder is polled far more
often than the rest. Aggregations absorb it map-side, but a join or window sends all of a key's rows to one task.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
)

from ladderworks.operators.bloom import check_hash_compatibility, likely_among
from ladderworks.sources.scratch import cached

# Session config: keys with at most this many rows are not worth splitting.
MIN_HOT_ROWS_CONF = "spark.ladderworks.minHotRows"
_DEFAULT_MIN_HOT_ROWS = 10_000

# Rows sampled per split of a hot key, enough to estimate the split size to within about 20%.
SAMPLES_PER_PIECE = 32

Join = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the keys that fill more than half a shuffle partition: at most twice the partition count."""

    hashes: tuple[int, ...]
    estimated_rows: float
    rows_per_piece: float

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def contain(self, key: Sequence[str]) -> Column:
        """Return a predicate that is true where the ``key`` columns match a hot key."""
        return expr(
            f"{_key_hash_sql(key)} IN ({', '.join(f'{key_hash}L' for key_hash in self.hashes)})"
        )


def _key_hash_sql(key: Sequence[str]) -> str:
    return f"xxhash64({', '.join(key)})" if key else "0L"


def find_hot_keys(
    rows: DataFrame, key: Sequence[str], total_rows: int | None = None
) -> HotKeys:
    """Detect hot keys from a sample. The estimate only affects how work is distributed, never query results.

    If ``total_rows`` is given, only a key's share of the rows matters, and the sample does not grow with the input.
    """
    conf = rows.sparkSession.conf
    min_rows = int(conf.get(MIN_HOT_ROWS_CONF, str(_DEFAULT_MIN_HOT_ROWS)))
    max_hot_keys = 2 * int(conf.get("spark.sql.shuffle.partitions"))
    if total_rows is not None:
        min_rows = max(min(min_rows, SAMPLES_PER_PIECE), total_rows // max_hot_keys)
    fraction = min(1.0, SAMPLES_PER_PIECE / min_rows)

    sample_df = rows.sample(fraction, seed=1).selectExpr(
        f"{_key_hash_sql(key)} AS key_hash"
    )
    counts = dict(
        sample_df.rollup("key_hash")
        .count()
        .orderBy(desc("count"), "key_hash")
        .take(max_hot_keys + 1)
    )
    threshold = max(min_rows * fraction, counts.pop(None, 0) / max_hot_keys)
    hot_counts = {
        key_hash: count for key_hash, count in counts.items() if count > threshold
    }
    return HotKeys(
        tuple(hot_counts), sum(hot_counts.values()) / fraction, threshold / fraction / 2
    )


def skew_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: list[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join the potentially skewed ``rows`` with ``lookup_df``, which must have at most one row per join key.

    Rows with hot keys use a broadcast join and are not shuffled. Only one lookup row per hot key is broadcast,
    so the broadcast size is bounded by the number of shuffle partitions regardless of data volume. All other rows
    use a regular join. ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. Pass ``hot`` to
    reuse previously detected hot keys.
    """
    if hot is None:
        hot = find_hot_keys(rows, key)
    if not hot:
        return rows.join(lookup_df, key, how)
    is_hot = hot.contain(key)
    return _join_hot_and_cold(
        rows.filter(~is_hot), rows.filter(is_hot), lookup_df, key, how, is_hot
    )


def among(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: list[str],
    spread_by: str,
    key_count: int | None = None,
) -> DataFrame:
    """Semi-join wide ``rows``, reading them once and shuffling only those that pass :func:`likely_among`.

    Rows with hot keys are salted by the ``spread_by`` column, and their lookup rows are replicated for every salt.
    """
    candidates_df = likely_among(rows, lookup_df, key, key_count)
    hot = find_hot_keys(rows, key)
    if not hot:
        return candidates_df.join(lookup_df, key, "left_semi")
    num_salts = when(
        hot.contain(key),
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    ).otherwise(1)
    salted_df = candidates_df.withColumn("_salt", pmod(F.hash(spread_by), num_salts))
    salted_lookup_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(salted_lookup_df, [*key, "_salt"], "left_semi").drop("_salt")


@contextmanager
def prepared_join(rows: DataFrame, key: list[str]) -> Iterator[Join]:
    """Yield a reusable inner :func:`skew_join`: ``rows`` is shuffled once, and each call moves only its lookup."""
    hot = find_hot_keys(rows, key)
    is_hot = hot.contain(key) if hot else lit(False)
    with ExitStack() as stack:
        sorted_df = rows.filter(~is_hot).repartition(*key).sortWithinPartitions(*key)
        cold_df = stack.enter_context(cached(sorted_df)).hint("merge")
        if hot:
            hot_df = stack.enter_context(cached(rows.filter(is_hot)))
            yield lambda lookup_df: _join_hot_and_cold(
                cold_df, hot_df, lookup_df, key, "inner", is_hot
            )
        else:
            yield lambda lookup_df: cold_df.join(lookup_df, key)


def _join_hot_and_cold(
    cold_df: DataFrame,
    hot_df: DataFrame,
    lookup_df: DataFrame,
    key: list[str],
    how: str,
    is_hot: Column,
) -> DataFrame:
    check_hash_compatibility(hot_df, lookup_df, key)
    hot_joined_df = hot_df.join(broadcast(lookup_df.filter(is_hot)), key, how)
    return cold_df.join(lookup_df, key, how).unionByName(hot_joined_df)
