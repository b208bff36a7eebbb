"""Rank a corpus against a set of items with BM25, in one scan and without indexing the documents.

All item terms are compiled into one Aho-Corasick automaton, wrapped in boundary markers so that only whole terms match.
The automaton is broadcast and counts terms directly from the text. It emits term ids, which map to the items containing
each term. Neither text nor counts are shuffled: each task emits only its top-k documents per item.
"""

import math
import string
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import partial, reduce
from itertools import chain
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, desc, explode, row_number

from ladderworks.llm.batches import iter_bytes, limit_batch_bytes, portions
from ladderworks.llm.frames import LARGEST_ID
from ladderworks.llm.items import Item, ItemBlocks
from ladderworks.sources.scratch import new_scratch_folder, scratch_scope, stage

# Byte translation: lowercase ASCII letters, keep digits and non-ASCII bytes, and map the rest to the boundary marker.
_BOUNDARY = " "
_TERM_BYTES = (string.ascii_letters + string.digits).encode() + bytes(range(128, 256))
_NORMALIZATION_TABLE = bytes(
    code if code in _TERM_BYTES else ord(_BOUNDARY) for code in range(256)
).lower()

# Approximate number of (document term, item) products that a task accumulates per batch.
_PRODUCTS_PER_BATCH = 2**19

# A term is common if it contributes to at least this fraction of all (document, item) pairs. Weights of the most common
# terms are stored in a dense matrix whose size is limited by _MATRIX_CELLS.
_COMMON_TERM_FRACTION = 0.005
_MATRIX_CELLS = 2**22


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    *,
    k: int = 10,
    k1: float = 0.8,
    b: float = 0.75,
    block_bytes: int = 4 * 2**20,
) -> DataFrame:
    """Return the top ``k`` documents per item as ``item_id``, ``rank`` (1-based), ``doc_id`` and ``score``.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. BM25 scores are integers, so
    they do not depend on summation order; ``k1`` is rounded to tenths and ``b`` to hundredths. For ``N`` documents with
    ``L`` terms in total, a term with document frequency ``df`` has weight ``floor(1000 * ln((2N + 2) / (2df + 1)))``.
    Each term occurrence in the item adds its weight times ``1e9 * tf DIV (1000 * tf + 10 * k1 * m)``, where ``m`` is
    ``100 - 100 * b + 100 * b * n * N DIV L`` for a document of ``n`` terms. Only positive scores are ranked, and ties
    are broken by ascending id, nulls last.

    Items (``item_id``, ``text``) are broadcast in blocks of about ``block_bytes``, with one scan per block.

    Documents that are null or have no terms are ignored, and such items produce no rows. Long texts are processed in
    full, in linear time. Every row of ``docs`` is counted and ranked separately, including duplicates. Items are
    deduplicated; different texts with the same or a null ``item_id`` are ranked independently. If either input is
    empty, so is the result. Other columns are ignored.
    """
    if k < 1 or k1 < 0 or not 0 <= b <= 1:
        raise ValueError(
            "k must be positive, k1 must not be negative, and b must be from 0 to 1"
        )
    limit_batch_bytes(docs.sparkSession)
    blocks = ItemBlocks(items, block_bytes)
    return reduce(
        DataFrame.union,
        [
            _rank_bm25(docs, block, k, round(10 * k1), round(100 * b))
            for block in blocks
        ],
    )


def guarded(text: bytes) -> str:
    """Decode one character per byte, lowercasing terms and using boundary markers for all other bytes and as padding."""
    return f"{_BOUNDARY}{text.translate(_NORMALIZATION_TABLE).decode('latin-1')}{_BOUNDARY}"


def build_term_automaton(
    items: list[Item],
) -> tuple[ahocorasick.Automaton, list[list[tuple[int, int]]]]:
    """Build an automaton that emits term ids, and a posting list of (item position, term frequency) per term."""
    postings = defaultdict(list)
    for position, (_, text) in enumerate(items):
        for term, item_tf in Counter(
            filter(None, guarded(text.encode()).split(_BOUNDARY))
        ).items():
            postings[term].append((position, item_tf))
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for term_id, term in enumerate(postings):
        automaton.add_word(f"{_BOUNDARY}{term}{_BOUNDARY}", term_id)
    automaton.make_automaton()
    return automaton, list(postings.values())


class ItemScorer:
    """Score documents against items using the term ids emitted by the automaton.

    ``positions`` and ``weights`` are the flattened posting lists. Per term, ``fan_outs`` is its number of postings and
    ``doc_fractions`` is the fraction of documents containing it. A few common terms account for most of the products,
    so they are scored with one dense matrix multiplication.
    """

    def __init__(
        self,
        items: int,
        fan_outs: np.ndarray,
        positions: np.ndarray,
        weights: np.ndarray,
        doc_fractions: np.ndarray,
    ) -> None:
        self.items = items
        self.positions = positions
        self.weights = weights
        self.first_outputs = np.cumsum(fan_outs) - fan_outs

        # Integer sums are exact in float64 below 2 ** 53, and a saturated term frequency is at most 10 ** 6.
        is_exact = np.bincount(positions, weights).max(initial=0) * 10**6 < 2**53
        common_terms = np.argsort(-doc_fractions * fan_outs)[
            : _MATRIX_CELLS // max(items, 1) if is_exact else 0
        ]
        common_terms = common_terms[
            doc_fractions[common_terms] * fan_outs[common_terms]
            >= _COMMON_TERM_FRACTION * items
        ]

        # All other terms map to a final row of zeros.
        self.matrix_rows = np.full(len(fan_outs), len(common_terms))
        self.matrix_rows[common_terms] = np.arange(len(common_terms))
        self.matrix = np.zeros((len(common_terms) + 1, items))
        self.matrix[np.repeat(self.matrix_rows, fan_outs), positions] = weights
        self.matrix[-1] = 0
        self.fan_outs = np.where(self.matrix_rows < len(common_terms), 0, fan_outs)

    def portions(self, counts: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Split into batches of whole documents, each with about ``_PRODUCTS_PER_BATCH`` products and scores."""
        cumulative_products = np.append(
            0, np.cumsum(self.fan_outs[counts["terms"].flatten().to_numpy()])
        )
        doc_end_offsets = cumulative_products[
            np.cumsum(counts["terms"].value_lengths().to_numpy())
        ]
        return portions(
            counts,
            np.diff(doc_end_offsets, prepend=0) + sum(self.matrix.shape),
            _PRODUCTS_PER_BATCH,
        )

    def scores(self, counts: pa.RecordBatch, saturated_tf: np.ndarray) -> np.ndarray:
        """Return the document-by-item score matrix, given the ``saturated_tf`` of each document's ``terms``."""
        term_ids = counts["terms"].flatten().to_numpy()
        doc_indices = np.repeat(
            np.arange(len(counts)), counts["terms"].value_lengths().to_numpy()
        )
        dense_tf = np.zeros((len(counts), len(self.matrix)))
        dense_tf[doc_indices, self.matrix_rows[term_ids]] = saturated_tf
        scores = (dense_tf @ self.matrix).astype(np.int64)

        fan_outs = self.fan_outs[term_ids]
        posting_indices = np.repeat(
            self.first_outputs[term_ids] - np.cumsum(fan_outs) + fan_outs, fan_outs
        ) + np.arange(fan_outs.sum())
        products = np.repeat(saturated_tf, fan_outs) * self.weights[posting_indices]
        np.add.at(
            scores.reshape(-1),
            np.repeat(doc_indices * self.items, fan_outs)
            + self.positions[posting_indices],
            products,
        )
        return scores


@scratch_scope()
def _rank_bm25(
    docs: DataFrame, items: list[Item], k: int, k1_tenths: int, b_percent: int
) -> DataFrame:
    spark = docs.sparkSession
    automaton, postings = build_term_automaton(items)
    automaton_bc = spark.sparkContext.broadcast(automaton)
    corpus_stats = Observation()
    texts_df = docs.select(col("doc_id").cast("long"), "text")
    scanned_df = texts_df.mapInArrow(
        partial(_count_terms, automaton_bc),
        "doc_id long, length long, terms array<int>, tf array<int>",
    )
    counts_df = stage(
        scanned_df.observe(
            corpus_stats, count("*").alias("documents"), F.sum("length").alias("length")
        )
    )

    # This collects at most one row per term in the block.
    doc_freqs = (
        counts_df.select(explode("terms").alias("term"))
        .groupBy("term")
        .count()
        .toArrow()
    )
    num_docs, total_length = itemgetter("documents", "length")(corpus_stats.get)
    idf = np.zeros(len(postings), np.int64)
    doc_fractions = np.zeros(len(postings))
    for term_id, doc_freq in zip(*doc_freqs.to_pydict().values()):
        idf[term_id] = math.floor(
            1000 * math.log((2 * num_docs + 2) / (2 * doc_freq + 1))
        )
        doc_fractions[term_id] = doc_freq / num_docs

    fan_outs = np.array([len(term_postings) for term_postings in postings], np.int64)
    positions, item_tf = (
        np.array(list(chain.from_iterable(postings)), np.int64).reshape(-1, 2).T.copy()
    )
    postings_bc = spark.sparkContext.broadcast(
        (
            [item_id for item_id, _ in items],
            fan_outs,
            positions,
            item_tf * np.repeat(idf, fan_outs),
            doc_fractions,
        )
    )
    saturation = partial(_tf_saturation, k1_tenths, b_percent, num_docs, total_length)
    candidates_df = counts_df.mapInArrow(
        partial(_partition_top_k, postings_bc, saturation, k),
        "item long, item_id long, doc_id long, score long",
    )
    rank = row_number().over(
        Window.partitionBy("item").orderBy(desc("score"), asc_nulls_last("doc_id"))
    )
    ranked_df = candidates_df.select(
        "item_id", rank.alias("rank"), "doc_id", "score"
    ).filter(col("rank") <= k)
    ranked_df = stage(ranked_df, new_scratch_folder(spark, "ranks"))
    automaton_bc.destroy()
    postings_bc.destroy()
    return ranked_df


def _count_terms(
    scanner: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each document's ``length`` in terms, matched ``terms`` and their ``tf``, skipping documents with no terms."""
    automaton = scanner.value
    for batch in batches:
        lengths, term_counts = [], []
        for text in map(guarded, iter_bytes(batch["text"])):
            in_term = np.frombuffer(text.encode("latin-1"), np.uint8) != ord(_BOUNDARY)
            lengths.append(np.count_nonzero(in_term[1:] > in_term[:-1]))
            matches = automaton.iter(text) if len(automaton) else ()
            term_counts.append(
                np.unique(
                    np.fromiter(map(itemgetter(1), matches), np.int32),
                    return_counts=True,
                )
            )
        terms, tf = (
            pa.array(
                [pair[i].astype(np.int32) for pair in term_counts], pa.list_(pa.int32())
            )
            for i in (0, 1)
        )
        counts = pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "length": np.array(lengths),
                "terms": terms,
                "tf": tf,
            }
        )
        yield counts.filter(pc.greater(counts["length"], 0))


def _tf_saturation(
    k1_tenths: int, b_percent: int, documents: int, length: int, counts: pa.RecordBatch
) -> np.ndarray:
    """Return BM25 saturated term frequencies, in millionths. Length norms use Python integers to avoid overflow."""
    norms = np.array(
        [
            100 - b_percent + b_percent * doc_length * documents // length
            for doc_length in counts["length"].to_pylist()
        ]
    )
    tf = counts["tf"].flatten().to_numpy().astype(np.int64)
    return (
        10**9
        * tf
        // (
            1000 * tf
            + k1_tenths * np.repeat(norms, counts["tf"].value_lengths().to_numpy())
        )
    )


def _partition_top_k(
    outputs: Broadcast, saturation: partial, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator:
    """Yield the top ``k`` documents per item within one partition.

    Scores below an item's current kth best are skipped. The rest are buffered until there are ``k`` times as many as
    there are items, so that sorting stays a constant fraction of the work regardless of the number of items.
    """
    item_ids, *term_arrays = outputs.value
    scorer = ItemScorer(len(item_ids), *term_arrays)
    candidates = [np.zeros((4, 0), np.int64)]
    num_buffered = 0
    thresholds = np.ones(len(item_ids), np.int64)
    for counts in chain.from_iterable(map(scorer.portions, batches)):
        scores = scorer.scores(counts, saturation(counts))
        doc_indices, item_indices = np.nonzero(scores >= thresholds)
        if len(doc_indices):
            ids = counts["doc_id"].take(doc_indices)
            candidates.append(
                np.array(
                    [
                        np.asarray(ids.is_null()),
                        ids.fill_null(LARGEST_ID),
                        -scores[doc_indices, item_indices],
                        item_indices,
                    ]
                )
            )
            num_buffered += len(doc_indices)
        if num_buffered >= k * len(item_ids):
            candidates = [_prune_to_top_k(candidates, k, thresholds)]
            num_buffered = 0

    is_null, doc_ids, neg_scores, item_indices = _prune_to_top_k(
        candidates, k, thresholds
    )
    ids = {
        "item_id": pa.array(item_ids, pa.int64()).take(item_indices),
        "doc_id": pa.array(doc_ids, mask=is_null == 1),
    }
    yield pa.record_batch({"item": item_indices, **ids, "score": -neg_scores})


def _prune_to_top_k(
    candidates: list[np.ndarray], k: int, thresholds: np.ndarray
) -> np.ndarray:
    """Return the top ``k`` candidates per item, updating ``thresholds`` in place with each item's kth score, if any.

    Each candidate is an array column of (id is null, id, negated score, item index).
    """
    merged = np.hstack(candidates)
    merged = merged[:, np.lexsort(merged)]
    ranks = np.arange(merged.shape[1]) - np.searchsorted(merged[-1], merged[-1])
    _, _, neg_scores, item_indices = merged[:, ranks == k - 1]
    thresholds[item_indices] = -neg_scores
    return merged[:, ranks < k]
