"""Map-side Bloom filtering that separates out rows with no possible join match before any shuffle.

The other side's join keys are inserted into a split-block Bloom filter (Putze, Sanders and Singler, 2007): each key
hashes to one block and sets one bit in each of its eight words. The filter is a table with one row per block, built
with a regular aggregation and applied with a broadcast join.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

# Session config key for the maximum filter size. Spark's broadcast is about 1.5 times the size of the filter.
MAX_FILTER_BYTES_CONF = "spark.ladderworks.maxFilterBytes"
_DEFAULT_MAX_FILTER_BYTES = 64 * 2**20

_WORDS_PER_BLOCK = 8
_BLOCK_BYTES = 8 * _WORDS_PER_BLOCK

# Keys per block at false positive rates of 0.1% and 50%, respectively.
_KEYS_PER_BLOCK = 32
_KEYS_PER_FULL_BLOCK = 160


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter over ``keys`` with ``blocks`` blocks. A filter with zero blocks passes every row."""

    keys: DataFrame
    blocks: int

    @classmethod
    def of(cls, keys: DataFrame, key_count: int | None = None) -> "BloomFilter":
        """Create a filter of two bytes per key, capped by ``MAX_FILTER_BYTES_CONF``. Pass ``key_count`` to skip a count.

        At the default limit, the false positive rate is 0.1% up to 33 million keys, 1% at 50 million and 14% at 100
        million. Above 50% the filter is not worth broadcasting, so it is created with zero blocks.
        """
        key_count = keys.count() if key_count is None else key_count
        max_bytes = max_filter_bytes(keys.sparkSession)
        num_blocks = min(
            math.ceil(max(key_count, 1) / _KEYS_PER_BLOCK), max_bytes // _BLOCK_BYTES
        )
        return cls(
            keys, num_blocks if key_count <= num_blocks * _KEYS_PER_FULL_BLOCK else 0
        )

    @property
    def bytes(self) -> int:
        return self.blocks * _BLOCK_BYTES

    def passed(self, df: DataFrame) -> DataFrame:
        """Return all rows whose key is in the filter, plus a few false positives. Key columns are matched by name."""
        return self._probe(df, "left_semi") if self.blocks else df

    def stopped(self, df: DataFrame) -> DataFrame:
        """Return the rows the filter rejects: the complement of :meth:`passed`."""
        return self._probe(df, "left_anti") if self.blocks else df.limit(0)

    def _probe(self, df: DataFrame, how: str) -> DataFrame:
        check_hash_compatibility(df, self.keys, self.keys.columns)
        key_sql = ", ".join(self.keys.columns)
        block_sql = f"pmod(xxhash64({key_sql}), {self.blocks})"
        masks = {
            f"_word{n}": f"shiftleft(1L, int(shiftright(xxhash64(1, {key_sql}), {6 * n}) & 63))"
            for n in range(_WORDS_PER_BLOCK)
        }
        word_aggs = [expr(f"bit_or({mask}) AS {word}") for word, mask in masks.items()]
        blocks_df = self.keys.groupBy(expr(f"{block_sql} AS _block")).agg(*word_aggs)
        all_bits_set = " AND ".join(
            f"({word} & {mask}) <> 0" for word, mask in masks.items()
        )
        return df.join(
            broadcast(blocks_df), expr(f"{block_sql} = _block AND {all_bits_set}"), how
        )


def max_filter_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(MAX_FILTER_BYTES_CONF, str(_DEFAULT_MAX_FILTER_BYTES)))


def likely_among(
    df: DataFrame, lookup: DataFrame, join_keys: list[str], key_count: int | None = None
) -> DataFrame:
    """Return all rows whose join key is in ``lookup`` (about ``key_count`` rows), plus a few false positives."""
    return BloomFilter.of(lookup.select(join_keys), key_count).passed(df)


def sparse_left_join(
    df: DataFrame, lookup: DataFrame, join_keys: list[str], key_count: int | None = None
) -> DataFrame:
    """Left join a wide, mostly unmatched ``df``. Rows rejected by a Bloom filter bypass the join and its shuffle.

    Both sides are read twice, so they should be stored or staged.
    """
    bloom = BloomFilter.of(lookup.select(join_keys), key_count)
    return (
        bloom.passed(df)
        .join(lookup, join_keys, "left")
        .unionByName(bloom.stopped(df), allowMissingColumns=True)
    )


def check_hash_compatibility(
    df: DataFrame, lookup: DataFrame, join_keys: list[str]
) -> None:
    """Raise ``TypeError`` if the join key types differ, since equal keys must hash identically on both sides."""
    if df.select(join_keys).dtypes != lookup.select(join_keys).dtypes:
        raise TypeError(
            f"Keys are known by their hashes, so {join_keys} must have the same types on both sides"
        )
