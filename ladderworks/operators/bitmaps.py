"""Exact filtering of wide rows by sequence number, using a few range-partitioned bitmaps.

The requested numbers are packed into 64-bit words, which are broadcast to avoid shuffling the rows. Sets too large for
one broadcast are split into bitmaps over disjoint ranges. Feeds are written in sequence order, so each bitmap scans
only its own range of the feed.

Sparse numbers take one word each. To cap the number of ranges, very large sets are split into larger bitmaps instead,
whose words are joined to rows prefiltered by a Bloom filter.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr

from ladderworks.operators.bloom import likely_among, max_filter_bytes
from ladderworks.operators.skew import skew_join
from ladderworks.operators.timeline import Timeline
from ladderworks.sources.scratch import stage_with_metrics

# Size of one word in a Spark broadcast, including its key and hash table overhead.
BYTES_PER_WORD = 64


@dataclass(frozen=True)
class Bitmap:
    """A set of ``column`` values in ``[low, high]``, stored as ``size`` rows of ``_word`` index and ``_bits`` mask."""

    column: str
    words: DataFrame
    size: int
    low: int
    high: int

    def select(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose value is in the bitmap, including duplicates."""
        in_range = df.filter(col(self.column).between(self.low, self.high))
        in_range = in_range.withColumn("_word", expr(_word(self.column)))
        if self.size <= _words_per_broadcast(df.sparkSession):
            joined = in_range.join(broadcast(self.words), "_word")
        else:
            joined = skew_join(
                likely_among(in_range, self.words, ["_word"], self.size),
                self.words,
                ["_word"],
            )
        return joined.filter(f"(_bits & {_bit_mask_sql(self.column)}) <> 0").select(
            df.columns
        )


def build_bitmaps(values: DataFrame, max_bitmaps: int = 16) -> list[Bitmap]:
    """Encode a single integer column as at most ``max_bitmaps`` bitmaps in ascending order, staging their words.

    Duplicates and nulls are ignored. Returns an empty list if there are no values.
    """
    (column,) = values.columns
    grouped = values.dropna().groupBy(expr(f"{_word(column)} AS _word"))
    words, metrics = stage_with_metrics(
        grouped.agg(expr(f"bit_or({_bit_mask_sql(column)}) AS _bits")),
        count="count(*)",
        first="min(_word)",
        last="max(_word)",
    )
    word_count = metrics["count"]
    starts = [metrics["first"]]
    if not word_count:
        return []
    max_words = max(
        _words_per_broadcast(values.sparkSession), math.ceil(word_count / max_bitmaps)
    )
    if word_count > max_words:
        numbered = Timeline.of(words, [], ["_word"]).numbered("place").rows
        starts = sorted(
            word
            for (word,) in numbered.filter(f"(place - 1) % {max_words} = 0")
            .select("_word")
            .collect()
        )
    bitmaps = []
    for start, end in pairwise([*starts, metrics["last"] + 1]):
        range_words = words.filter(col("_word").between(start, end - 1))
        bitmaps.append(
            Bitmap(
                column,
                range_words,
                min(max_words, word_count - max_words * len(bitmaps)),
                64 * start,
                64 * end - 1,
            )
        )
    return bitmaps


def _words_per_broadcast(spark: SparkSession) -> int:
    return max_filter_bytes(spark) // BYTES_PER_WORD


def _word(column: str) -> str:
    return f"shiftright(bigint({column}), 6)"


def _bit_mask_sql(column: str) -> str:
    return f"shiftleft(1L, int({column} & 63))"
