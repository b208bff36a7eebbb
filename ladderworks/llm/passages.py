"""Split a corpus into passages and group them into bundles, so that identical word windows share a bundle.

Each window has an *anchor*: the minimum hash of its n-grams (winnowing; Schleimer et al., 2003). Identical windows
have the same anchor, and adjacent windows usually do too, so only about one anchor per six words is shuffled.
Windows with a unique anchor cannot be duplicates. The rest are assigned to the bundle of their anchor's first
occurrence, which limits the fragmentation of long duplicated spans.

A boilerplate phrase would make its bundle grow without bound. Windows with such a frequent anchor are therefore bundled
in a second pass, anchored on the whole window, where only the first occurrence must be a *source* to match against.
The few hot windows that account for a large share of all duplicates go to one bundle, which avoids sorting them.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct, when, xxhash64

from ladderworks.llm.batches import iter_bytes, portions
from ladderworks.llm.frames import ROW_KEY
from ladderworks.llm.words import mix64, word_bounds, hash_words
from ladderworks.operators.bloom import likely_among
from ladderworks.sources.scratch import stage, stage_with_metrics

# A passage is identified by its document and the offset of its first word in that document.
PASSAGE_KEY = [*ROW_KEY, "start"]

# Anchors share a bundle if they first occur in the same block of this many words of a document.
_BUNDLE_WORDS = 256
_HOT_BUNDLE = 0
# Bytes of text hashed per batch, small enough for the arrays to fit in the CPU cache.
_BYTES_PER_BATCH = 2**17

_KEY_SCHEMA = "id_key long, text_key long, start int"


def bundle_candidate_passages(
    texts: DataFrame, window: int, max_anchor_frequency: int
) -> DataFrame:
    """Return candidate duplicate passages of distinct ``texts`` (``PASSAGE_KEY``, ``text``), with a ``words`` count.

    Every repeat of ``window`` words lies in a passage whose ``bundle`` also holds its first occurrence, in a passage
    flagged ``is_source``. Each anchor yields at most ``max_anchor_frequency`` sources; the number of other passages is
    unbounded.
    """
    bundle_id = xxhash64(
        "first.id_key", "first.text_key", expr(f"first.window DIV {_BUNDLE_WORDS}")
    )
    regular_runs, hot_runs = _find_shared_anchors(
        texts, window, max(1, window * 2 // 5), max_anchor_frequency
    )
    bundle_id_or_null = when(col("occurrences") <= max_anchor_frequency, bundle_id)
    passages = _extract_passages(
        texts,
        _assign_bundle(regular_runs, bundle_id_or_null, True),
        _assign_bundle(hot_runs, None, True),
    )

    frequent_passages = passages.filter("bundle IS NULL").select(*PASSAGE_KEY, "text")
    regular_runs, hot_runs = _find_shared_anchors(
        frequent_passages, window, window, max_anchor_frequency
    )
    first_hot_runs = hot_runs.groupBy("anchor").agg(
        F.min(struct(*ROW_KEY, "window", "words", "start")).alias("first")
    )
    rebundled_passages = _extract_passages(
        frequent_passages,
        _assign_bundle(
            regular_runs, bundle_id, col("first") == struct(*ROW_KEY, "window")
        ),
        _assign_bundle(first_hot_runs.select("first.*"), _HOT_BUNDLE, True),
        _assign_bundle(hot_runs, _HOT_BUNDLE, False),
    )
    return passages.filter("bundle IS NOT NULL").union(rebundled_passages)


def anchor_runs(texts: list[bytes], window: int, phrase: int) -> tuple[np.ndarray, ...]:
    """Find runs of consecutive windows that share the same occurrence of an anchor of ``phrase`` words.

    Returns arrays with each run's text index, anchor hash, first window offset and number of words covered.
    """
    hashes, lengths = hash_words(texts)
    padded_hashes = np.append(hashes, np.zeros(window, np.uint64))
    text_ends = np.cumsum(lengths)
    ngram_hashes = np.zeros(len(padded_hashes) - phrase, np.uint64)
    for offset in range(phrase):
        ngram_hashes += padded_hashes[offset : offset + len(ngram_hashes)]
        mix64(ngram_hashes)

    # Pack each n-gram's offset in the window into the low bits, so one minimum yields both the hash and its position.
    offset_mask = np.uint64(2 ** (window - phrase).bit_length() - 1)
    ngram_hashes &= ~offset_mask
    min_hashes = ngram_hashes[: len(hashes)].copy()
    for offset in range(1, window - phrase + 1):
        ngram_hashes += np.uint64(1)
        np.minimum(
            min_hashes, ngram_hashes[offset : offset + len(min_hashes)], out=min_hashes
        )

    full_windows = np.flatnonzero(
        np.arange(window, len(hashes) + window) <= np.repeat(text_ends, lengths)
    )
    run_boundaries = np.flatnonzero(
        np.diff(
            full_windows + (min_hashes[full_windows] & offset_mask).view(np.int64),
            prepend=-1,
        )
        != 0
    )
    run_starts = full_windows[run_boundaries]
    text_ids = np.searchsorted(text_ends, run_starts, "right")
    word_counts = np.diff(run_boundaries, append=len(full_windows)) + window - 1
    return (
        text_ids,
        (min_hashes[run_starts] & ~offset_mask).view(np.int64),
        run_starts - (text_ends - lengths)[text_ids],
        word_counts,
    )


def _find_shared_anchors(
    texts: DataFrame, window: int, phrase: int, max_anchor_frequency: int
) -> tuple[DataFrame, DataFrame]:
    """Return the window runs whose anchor occurs more than once, split into regular and hot anchors.

    Regular runs include their anchor's ``occurrences`` count and ``first`` location. An anchor is hot if it exceeds
    ``max_anchor_frequency`` and would fill half a shuffle partition, so there are at most two per partition.
    """
    schema = f"{_KEY_SCHEMA}, anchor long, window int, words int"
    runs = stage(texts.mapInArrow(partial(_anchor_run_batches, window, phrase), schema))
    # Most anchors are unique, and counting them is much cheaper than sorting them with their locations.
    repeated_anchors = runs.groupBy("anchor").count().filter("count > 1")
    repeated_anchors, metrics = stage_with_metrics(
        repeated_anchors, anchors="count(*)", runs="coalesce(sum(count), 0)"
    )
    skew_threshold = metrics["runs"] / (
        2 * int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    hot_anchors = repeated_anchors.filter(
        col("count") > max(max_anchor_frequency, skew_threshold)
    )
    is_hot = col("anchor").isin([row.anchor for row in hot_anchors.collect()])

    regular_runs = likely_among(
        runs.filter(~is_hot), repeated_anchors, ["anchor"], metrics["anchors"]
    )
    by_anchor = Window.partitionBy("anchor")
    anchor_stats = {
        "occurrences": count("*").over(by_anchor),
        "first": F.min(struct(*ROW_KEY, "window")).over(by_anchor),
    }
    return regular_runs.withColumns(anchor_stats).filter(
        "occurrences > 1"
    ), runs.filter(is_hot)


def _assign_bundle(
    runs: DataFrame, bundle: Column | int | None, is_source: Column | bool
) -> DataFrame:
    bundle_columns = [
        lit(bundle).cast("long").alias("bundle"),
        lit(is_source).alias("is_source"),
    ]
    return runs.select(*PASSAGE_KEY, "window", "words", *bundle_columns)


def _extract_passages(texts: DataFrame, *bundled_runs: DataFrame) -> DataFrame:
    """Extract the text of ``bundled_runs`` as passages, merging overlapping runs in the same bundle."""
    runs = reduce(DataFrame.union, bundled_runs)
    over_clause = f"OVER (PARTITION BY {', '.join(PASSAGE_KEY)}, bundle, is_source ORDER BY window)"
    is_start_sql = f"(lag(window + words) {over_clause} >= window) IS NOT TRUE AS opens"
    is_end_sql = f"(lead(window) {over_clause} <= window + words) IS NOT TRUE AS closes"
    boundaries = (
        runs.repartition(*PASSAGE_KEY)
        .selectExpr("*", is_start_sql, is_end_sql)
        .filter("opens OR closes")
    )
    spans = boundaries.selectExpr(
        "*", f"if(closes, window + words, lead(window + words) {over_clause}) AS end"
    ).filter("opens")
    spans_by_text = spans.groupBy(*PASSAGE_KEY).agg(
        expr("collect_list(struct(bundle, is_source, window, end)) AS spans")
    )
    spans_by_text, metrics = stage_with_metrics(spans_by_text, texts="count(*)")
    joined = likely_among(texts, spans_by_text, ["id_key"], metrics["texts"]).join(
        spans_by_text, PASSAGE_KEY
    )
    return stage(
        joined.mapInArrow(
            _passage_batches,
            f"{_KEY_SCHEMA}, bundle long, is_source boolean, words int, text binary",
        )
    )


def _anchor_run_batches(
    window: int, phrase: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sub_batches = (
        portions(batch, pc.binary_length(batch["text"]).fill_null(0), _BYTES_PER_BATCH)
        for batch in batches
    )
    for batch in chain.from_iterable(sub_batches):
        row_indices, anchors, run_starts, word_counts = anchor_runs(
            list(iter_bytes(batch["text"])), window, phrase
        )
        keys = batch.select(PASSAGE_KEY).take(row_indices)
        values = [
            anchors,
            (keys["start"].to_numpy() + run_starts).astype(np.int32),
            word_counts.astype(np.int32),
        ]
        yield pa.record_batch(
            [*keys.columns, *values], [*PASSAGE_KEY, "anchor", "window", "words"]
        )


def _passage_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    key_fields = {"id_key": pa.int64(), "text_key": pa.int64(), "start": pa.int32()}
    row_type = pa.struct(
        key_fields
        | {
            "bundle": pa.int64(),
            "is_source": pa.bool_(),
            "words": pa.int32(),
            "text": pa.binary(),
        }
    )
    for batch in batches:
        passages = []
        rows = zip(*batch.select([*PASSAGE_KEY, "spans"]).to_pydict().values())
        for (*doc_key, offset, spans), text in zip(rows, iter_bytes(batch["text"])):
            starts, ends = word_bounds(text)
            for *bundle_values, start, end in map(dict.values, spans):
                passage_text = text[starts[start - offset] : ends[end - offset - 1]]
                passages.append(
                    (*doc_key, start, *bundle_values, end - start, passage_text)
                )
        yield pa.RecordBatch.from_struct_array(pa.array(passages, row_type))
