"""Detect and collapse periodic runs: spans of text in which a word sequence repeats consecutively.

A phrase of ``n`` words that recurs ``d <= n`` words later forms a span of ``n + d`` words with period ``d``.
If the two occurrences are a maximal pair, no adjacent word continues that period. Maximal pairs that are close enough
together therefore correspond exactly to the runs, and no extension step is needed.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, col, inline

from ladderworks.llm.batches import iter_bytes, index_pieces, limit_batch_bytes
from ladderworks.llm.frames import restore_columns, stash_columns
from ladderworks.llm.maximal_pairs import find_nearby_maximal_pairs, build_suffix_array
from ladderworks.llm.words import merge_spans, without_spans

# (start word index, length in words, smallest period)
Run = tuple[int, int, int]


def collapse_runs(
    docs: DataFrame, *, min_words: int = 6, min_repeats: int = 4
) -> DataFrame:
    """Collapse each run in ``text`` to its first period, and add ``runs`` (``start``, ``length``, ``period``).

    Words are split on ASCII whitespace, compared exactly and indexed from 0. A run is a maximal periodic span of at
    least ``min_words`` words and at least ``min_repeats`` times its smallest period. Runs may overlap or nest, and are
    sorted by start, then period. A word is removed if it falls inside any run, past that run's first period.
    The remaining text keeps its whitespace.

    Null and empty texts have no runs and are unchanged. Long texts are processed in full, with no limit on the period,
    in roughly O(n log n) time. Rows are processed independently without a shuffle, so duplicate rows, null ids and
    empty input need no special handling. Other columns are preserved; an existing ``runs`` is overwritten.
    """
    finder = RunFinder(min_words, min_repeats)
    limit_batch_bytes(docs.sparkSession)

    @arrow_udf("text binary, runs array<struct<start: int, length: int, period: int>>")
    def collapse_batch(batch: pa.Array) -> pa.Array:
        texts = list(iter_bytes(batch))
        batch_runs = finder.runs(texts)
        spans = [
            merge_spans(
                (start + period, start + length) for start, length, period in runs
            )
            for runs in batch_runs
        ]
        collapsed = pa.array(
            list(map(without_spans, texts, spans)),
            pa.binary(),
            mask=np.asarray(batch.is_null()),
        )
        run_type = pa.struct(dict.fromkeys(["start", "length", "period"], pa.int32()))
        return pa.StructArray.from_arrays(
            [collapsed, pa.array(batch_runs, pa.list_(run_type))], ["text", "runs"]
        )

    df = stash_columns(docs, inline(array(collapse_batch("text"))))
    return restore_columns(
        df.withColumn("text", col("text").cast("string")), "text", "runs"
    )


@dataclass(frozen=True)
class RunFinder:
    """Finds periodic runs of at least ``min_words`` words and ``min_repeats`` periods."""

    min_words: int
    min_repeats: int

    def __post_init__(self) -> None:
        if self.min_repeats < 2:
            raise ValueError("A run repeats its period at least twice")

    def runs(self, texts: list[bytes]) -> list[list[Run]]:
        """Return each text's runs, using one suffix array over all texts, each terminated by a unique sentinel."""
        vocabulary, word_ids, offsets = index_pieces(texts, bytes.split)
        text_ids = np.arange(len(texts))
        words = np.insert(
            word_ids.astype(np.int64), offsets[1:], len(vocabulary) + text_ids
        )
        pos_to_text = np.repeat(text_ids, np.diff(offsets) + 1)
        text_starts = offsets[:-1] + text_ids

        extra_repeats = self.min_repeats - 1
        min_match_length = max(
            extra_repeats, math.ceil(self.min_words * extra_repeats / self.min_repeats)
        )
        suffixes, lcp = build_suffix_array(words, pos_to_text, min_match_length)

        # Multiples of a period produce the same span, so keep only the smallest.
        periods = {}
        for start, distance, length in find_nearby_maximal_pairs(
            words, suffixes, lcp, lambda n: n // extra_repeats
        ):
            if length + distance >= self.min_words:
                periods[start, length + distance] = min(
                    distance, periods.get((start, length + distance), distance)
                )

        runs = [[] for _ in texts]
        for start, period, length in sorted(
            (start, period, length) for (start, length), period in periods.items()
        ):
            runs[pos_to_text[start]].append(
                (start - int(text_starts[pos_to_text[start]]), length, period)
            )
        return runs
