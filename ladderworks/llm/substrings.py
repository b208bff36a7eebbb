"""Exact substring deduplication using suffix automata built over reference shards.

The corpus is deduplicated against itself. Matching every document against every automaton would take quadratic time, so
:mod:`ladderworks.llm.passages` first selects candidate passages and assigns each to the shard where it may match. The
automata's matching statistics, which compare the actual words, then determine what to remove. Exact duplicate texts are
handled up front: only the first occurrence is matched, and every window of the later copies counts as a duplicate.

Automata are broadcast in descending order of load, up to a fixed budget, so passages shared by many documents are
matched without a shuffle. The remaining automata are built in the tasks their passages are shuffled to.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import batched, chain, groupby

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    create_map,
    desc,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from ladderworks.llm.batches import iter_bytes, limit_batch_bytes
from ladderworks.llm.frames import (
    LARGEST_ID,
    ROW_KEY,
    once,
    stashed_column,
    restore_columns,
    row_key,
    stash_columns,
)
from ladderworks.llm.passages import PASSAGE_KEY, bundle_candidate_passages
from ladderworks.llm.suffix_automaton import Passage, SuffixAutomaton
from ladderworks.llm.words import Span, merge_spans, without_spans, word_bounds
from ladderworks.operators.bloom import BloomFilter, sparse_left_join
from ladderworks.operators.skew import find_hot_keys, skew_join
from ladderworks.sources.scratch import (
    new_scratch_folder,
    scratch_scope,
    stage,
    stage_with_metrics,
)

_MATCHES_SCHEMA = "id_key long, text_key long, start int, end int"
_MATCHES_PER_BATCH = 10_000
_END_OF_TEXT = 2**31 - 1
_CONTENT_KEY = ["text_key", "second_hash"]

PassageMatches = tuple[Passage, list[Span]]


def dedup_substrings(
    docs: DataFrame,
    *,
    min_words: int = 20,
    shard_words: int = 2**14,
    broadcast_words: int = 2**17,
    crowded_above: int = 512,
) -> DataFrame:
    """Remove duplicate passages from ``text``; add ``n_words`` (original count), ``n_removed`` and ``removed_spans``.

    Words are split on ASCII whitespace and compared exactly. A word is removed if it belongs to a window of
    ``min_words`` consecutive words that also occurs earlier in the input: under a smaller ``doc_id``, or earlier in the
    same text. Spans are maximal, zero-based word ranges ``[start, end)``. The remaining text keeps its whitespace.

    Each reference shard holds about ``shard_words`` words, and automata totaling at most ``broadcast_words`` words are
    broadcast; each word uses about 500 bytes of worker memory. Phrases occurring more than ``crowded_above`` times are
    spread across many shards. These settings do not affect the result, barring hash collisions: exact duplicate texts
    are identified by 128 hash bits, and a 64-bit collision between two windows of a hot phrase can hide a duplicate.

    Null and empty texts have no words and are returned unchanged. If every word is removed, only leading whitespace
    remains. Long texts are processed in full, in linear time. Rows with the same id and text are treated as one
    document, and all of them are returned. Ties on id are broken by text hash, and null ids sort last. Empty input
    produces empty output. Other columns are preserved unless their names collide with an added column.
    """
    if min_words < 1 or shard_words < 1 or broadcast_words < 0:
        raise ValueError(
            "min_words and shard_words must be positive, and broadcast_words must not be negative"
        )
    spark = docs.sparkSession
    limit_batch_bytes(spark)
    with scratch_scope():
        unique_texts, duplicates = _dedup_exact_texts(docs)
        passages = bundle_candidate_passages(unique_texts, min_words, crowded_above)
        full_text_matches = duplicates.select(*ROW_KEY, lit(0), lit(_END_OF_TEXT))
        matches = _find_matches(
            passages, min_words, shard_words, broadcast_words
        ).union(full_text_matches)
        matches_by_doc = matches.groupBy(*ROW_KEY).agg(
            collect_set(struct("start", "end")).alias("matches")
        )
        staged_matches = stage(matches_by_doc, new_scratch_folder(spark, "repeats"))

    @arrow_udf(
        "text binary, n_words long, n_removed long, removed_spans array<struct<start: int, end: int>>"
    )
    def remove_spans_udf(texts: pa.Array, matches: pa.Array) -> pa.Array:
        return _remove_matched_spans(texts, matches, min_words)

    original_text = stashed_column(docs, "text")
    df = sparse_left_join(
        stash_columns(docs, *row_key(LARGEST_ID)), staged_matches, ROW_KEY
    )
    df = df.withColumn("edit", once(remove_spans_udf(original_text, "matches"))).select(
        "*", "edit.*"
    )
    df = df.withColumn("text", coalesce(col("text").cast("string"), original_text))
    return restore_columns(df, "text", "n_words", "n_removed", "removed_spans")


def _dedup_exact_texts(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each distinct text under its lowest id, and its duplicates' row keys. Only duplicated texts are shuffled."""
    df = docs.select(*row_key(LARGEST_ID), "text").selectExpr(
        "*", "0 AS start", "xxhash64(1, text) AS second_hash"
    )
    keys, metrics = stage_with_metrics(
        df.select("id_key", *_CONTENT_KEY), count="count(*)"
    )
    groups = keys.groupBy(*_CONTENT_KEY).agg(
        F.min("id_key").alias("first_id"), count("*").alias("copies")
    )
    duplicate_groups = stage(groups.filter("copies > 1"))
    duplicate_keys = skew_join(
        keys,
        duplicate_groups,
        _CONTENT_KEY,
        hot=find_hot_keys(keys, _CONTENT_KEY, metrics["count"]),
    )

    # Spark also applies the window group limit before the shuffle, so each task emits a heavily duplicated text once.
    bloom = BloomFilter.of(duplicate_groups.select("text_key"))
    window = Window.partitionBy(*_CONTENT_KEY).orderBy("id_key")
    first_occurrences = (
        bloom.passed(df)
        .withColumn("place", row_number().over(window))
        .filter("place = 1")
    )
    unique_texts = bloom.stopped(df).union(stage(first_occurrences.drop("place")))
    return unique_texts.select(*PASSAGE_KEY, "text"), duplicate_keys.filter(
        "id_key > first_id"
    )


def _find_matches(
    passages: DataFrame, min_words: int, shard_words: int, broadcast_words: int
) -> DataFrame:
    """Return the row key, ``start`` and ``end`` of each passage's maximal matches in its shard's automaton."""
    spark = passages.sparkSession
    num_tasks = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    size_aggs = [
        expr("coalesce(sum(if(is_source, words, 0)), 0) AS size"),
        expr("coalesce(sum(words), 0) AS demand"),
    ]
    totals = passages.agg(*size_aggs).first()
    passages = passages.withColumn(
        "shard", pmod("bundle", lit(totals.size // shard_words + 1))
    )

    # Only these shards can exceed the average load per task.
    busiest_shards = (
        passages.groupBy("shard")
        .agg(*size_aggs)
        .orderBy(desc("demand"), "shard")
        .take(num_tasks)
    )
    target_load = max(shard_words, totals.demand / num_tasks)
    budget = broadcast_words
    broadcast_shards = []
    slice_counts = {}
    for shard, size, demand in busiest_shards:
        if size <= budget:
            broadcast_shards.append(shard)
            budget -= size
        elif demand - size > target_load:
            slice_counts[shard] = math.ceil((demand - size) / target_load)

    is_broadcast = col("shard").isin(broadcast_shards)
    broadcast_matches = _match_by_broadcast(passages.filter(is_broadcast), min_words)
    return broadcast_matches.union(
        _match_by_shard(passages.filter(~is_broadcast), slice_counts, min_words)
    )


def _match_by_broadcast(passages: DataFrame, min_words: int) -> DataFrame:
    automata = defaultdict(SuffixAutomaton)
    for shard, passage in sorted(
        _rows(passages.filter("is_source").toArrow().to_batches(), "shard")
    ):
        automata[shard].absorb(passage, min_words)
    automata_bc = passages.sparkSession.sparkContext.broadcast(
        {shard: vars(automaton) for shard, automaton in automata.items()}
    )
    return passages.mapInArrow(
        lambda batches: _to_record_batches(
            _match_with_broadcast_automata(automata_bc, batches, min_words)
        ),
        _MATCHES_SCHEMA,
    )


def _match_by_shard(
    passages: DataFrame, slice_counts: dict[int, int], min_words: int
) -> DataFrame:
    """Repartition by shard and match. Hot shards are salted into slices, with source passages replicated to each."""
    slice_count_map = create_map(
        *[lit(value).cast("long") for value in chain((-1, 1), *slice_counts.items())]
    )
    num_slices = coalesce(try_element_at(slice_count_map, col("shard")), lit(1))
    salt = pmod(xxhash64(*PASSAGE_KEY), num_slices)
    target_slices = when(
        col("is_source"), sequence(lit(0).cast("long"), num_slices - 1)
    ).otherwise(array(salt))
    salted = passages.withColumn("slice", target_slices).withColumn(
        "slice", explode("slice")
    )
    num_partitions = int(passages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = ["shard", "slice", desc("is_source"), *PASSAGE_KEY]
    sorted_df = salted.repartition(
        num_partitions, "shard", "slice"
    ).sortWithinPartitions(*sort_cols)
    return sorted_df.mapInArrow(
        lambda batches: _to_record_batches(
            _match_with_local_automata(batches, min_words)
        ),
        _MATCHES_SCHEMA,
    )


def _rows(batches: Iterable[pa.RecordBatch], *column_names: str) -> Iterator[tuple]:
    """Yield one tuple per row: the values of ``column_names``, followed by the row's passage."""
    for batch in batches:
        columns = batch.to_pydict()
        passages = zip(
            zip(*map(columns.get, ROW_KEY)),
            columns["start"],
            map(bytes.split, columns["text"]),
        )
        yield from zip(*map(columns.get, column_names), passages)


def _match_with_broadcast_automata(
    automata_bc: Broadcast, batches: Iterator[pa.RecordBatch], min_words: int
) -> Iterator[PassageMatches]:
    for shard, passage in _rows(batches, "shard"):
        yield passage, SuffixAutomaton(**automata_bc.value[shard]).repeats(
            passage, min_words
        )


def _match_with_local_automata(
    batches: Iterator[pa.RecordBatch], min_words: int
) -> Iterator[PassageMatches]:
    """Match with one automaton in memory at a time. Source passages must come first; only slice 0 emits their matches."""
    for (_, slice_id), rows in groupby(
        _rows(batches, "shard", "slice", "is_source"), lambda row: row[:2]
    ):
        automaton = SuffixAutomaton()
        for *_, is_source, passage in rows:
            spans = (
                automaton.absorb(passage, min_words)
                if is_source
                else automaton.repeats(passage, min_words)
            )
            if not (is_source and slice_id):
                yield passage, spans


def _to_record_batches(
    passage_matches: Iterator[PassageMatches],
) -> Iterator[pa.RecordBatch]:
    """Convert matches to Arrow record batches, merging spans across consecutive passages of the same document."""
    row_type = pa.struct(
        {
            "id_key": pa.int64(),
            "text_key": pa.int64(),
            "start": pa.int32(),
            "end": pa.int32(),
        }
    )
    matches = (
        (*doc_key, *span)
        for doc_key, doc_matches in groupby(passage_matches, lambda pair: pair[0][0])
        for span in merge_spans(chain.from_iterable(spans for _, spans in doc_matches))
    )
    return (
        pa.RecordBatch.from_struct_array(pa.array(batch, row_type))
        for batch in batched(matches, _MATCHES_PER_BATCH)
    )


def _remove_matched_spans(
    texts: pa.Array, matches: pa.Array, min_words: int
) -> pa.Array:
    """Return each deduplicated text (null if unchanged) with its word counts and removed spans."""
    results = []
    for text, doc_matches in zip(iter_bytes(texts), matches.to_pylist()):
        n_words = len(word_bounds(text)[0])
        spans = merge_spans(
            (match["start"], min(match["end"], n_words))
            for match in doc_matches or ()
            if n_words >= min_words
        )
        deduped_text = without_spans(text, spans) if spans else None
        results.append(
            (deduped_text, n_words, sum(end - start for start, end in spans), spans)
        )
    spans = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
    count_fields = {"n_words": pa.int64(), "n_removed": pa.int64()}
    return pa.array(
        results,
        pa.struct({"text": pa.binary(), **count_fields, "removed_spans": spans}),
    )
