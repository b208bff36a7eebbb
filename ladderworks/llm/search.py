"""Exact top-k inner product search using the threshold algorithm of Fagin, Lotem and Naor (2001).

Queries and candidates are partitioned into blocks, and each task searches one candidate block for one query block.
The global top ``k`` is a subset of the per-block top ``k`` results. The algorithm terminates early when a few
dimensions dominate the score. When weight is spread evenly over many, it scores nearly every candidate once.

Candidate blocks are searched in rounds of increasing size. Each query uses its kth best score so far as a lower bound:
it stops scanning a block once the threshold falls below that bound, and emits only candidates that meet it.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    when,
)

from ladderworks.sources.scratch import stage

_BLOCK_VALUES = 2**22
_QUERIES_PER_BATCH = 128
_ROUND_GROWTH_FACTOR = 8
_BLOCK_PAIR_KEY = ["query_block", "candidate_block"]
_RESULT_COLUMNS = ["query_row", "query_id", "vec_id", "score"]


def quantize(vector: Column, scale: float = 256) -> Column:
    """Quantize each component to ``floor(scale * x)``. A null vector or a null or non-finite component yields null."""
    is_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    return when(is_finite, transform(vector, lambda x: floor(x.cast("double") * scale)))


def top_k(
    queries: DataFrame, candidates: DataFrame, k: int, *, block_rows: int = 16_384
) -> DataFrame:
    """Return the top ``k`` candidates per query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs need an integer ``vec_id`` and an integer array ``vector``; see :func:`quantize`. The score is the
    exact inner product, with ties broken by smaller id. Each query excludes candidates with its own id, and returns all
    others if there are fewer than ``k``. A task holds about ``block_rows`` vectors per side, fewer in high dimensions.

    Rows with a null id, vector or component are dropped. Duplicate rows and ids are not deduplicated: each query row
    gets its own ``k`` results, and each candidate row its own rank. Shorter and empty vectors are zero-padded. If
    either input is empty, so is the result. Other columns are ignored. A score that overflows bigint raises an error.
    """
    if k < 1 or block_rows < 1:
        raise ValueError("k and block_rows must be positive")
    queries, candidates = _prepare_vectors(queries), _prepare_vectors(candidates)
    counts, dims = zip(
        *(
            df.agg(F.count("*"), F.max(size("vector"))).first()
            for df in (queries, candidates)
        )
    )
    block_rows = min(block_rows, max(1, _BLOCK_VALUES // max(dim or 1 for dim in dims)))
    num_query_blocks, num_candidate_blocks = (
        max(1, math.ceil(count / block_rows)) for count in counts
    )

    queries = queries.withColumn(
        "query_block", pmod(F.hash("row"), lit(num_query_blocks))
    )
    candidates = candidates.withColumn(
        "candidate_block", pmod(F.hash("row"), lit(num_candidate_blocks))
    )

    def run_round(blocks: range, bounded_queries: DataFrame) -> DataFrame:
        round_queries = bounded_queries.withColumn(
            "candidate_block", _explode_blocks(blocks)
        )
        round_candidates = candidates.filter(
            col("candidate_block").between(blocks[0], blocks[-1])
        )
        round_candidates = round_candidates.withColumn(
            "query_block", _explode_blocks(range(num_query_blocks))
        )
        block_pairs = round_queries.groupBy(*_BLOCK_PAIR_KEY).cogroup(
            round_candidates.groupBy(*_BLOCK_PAIR_KEY)
        )
        schema = ", ".join(f"{name} long" for name in _RESULT_COLUMNS)
        return block_pairs.applyInArrow(
            lambda left, right: _search_block_pair(left, right, k), schema
        )

    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    first_round, *remaining_rounds = _plan_rounds(
        num_candidate_blocks, math.ceil(parallelism / num_query_blocks)
    )
    best = _rank_top_k(
        run_round(first_round, queries.withColumn("floor", lit(None).cast("long"))), k
    )
    for blocks in remaining_rounds:
        best = stage(best)
        bounds = best.filter(col("rank") == k).selectExpr(
            "query_row AS row", "score AS floor"
        )
        best = _rank_top_k(
            best.select(_RESULT_COLUMNS).union(
                run_round(blocks, queries.join(bounds, "row", "left"))
            ),
            k,
        )
    return best.select("query_id", "rank", "vec_id", "score")


class SortedLists:
    """An index of candidate vectors with one sorted list per dimension. The input must be sorted by id."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.vectors = ids, vectors
        self.ascending = np.argsort(vectors, axis=0)
        self.values = np.take_along_axis(vectors, self.ascending, axis=0)
        self.scored_pairs = 0

    def search(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        bounds: np.ndarray | None = None,
    ) -> dict[str, np.ndarray]:
        """Return the top ``k`` candidates per query as the arrays ``query`` (its index), ``vec_id`` and ``score``.

        Each query scans only the lists of its nonzero dimensions: descending for a positive weight, ascending for a
        negative one. Dense queries, which read at least a third of the lists in use, would all visit the same
        candidates, so they are scanned together and scored with one matrix product. ``bounds`` holds each query's
        minimum score; candidates below it are pruned.
        """
        bounds = (
            np.full(len(queries), -math.inf, queries.dtype)
            if bounds is None
            else bounds
        )
        scan_mask = np.hstack([queries > 0, queries < 0])
        is_dense = 3 * scan_mask.sum(axis=1) >= scan_mask.any(axis=0).sum()
        results = []
        for group in [np.flatnonzero(is_dense), *np.flatnonzero(~is_dense)[:, None]]:
            hits = self._descend(query_ids[group], queries[group], k, bounds[group])
            results.append(hits | {"query": group[hits["query"]]})
        return {
            name: np.concatenate([hits[name] for hits in results])
            for name in results[0]
        }

    def _descend(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, bounds: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Scan the sorted lists with a doubling step size, computing the full score of each new candidate.

        A query terminates when its kth best score exceeds the threshold. The threshold is the score of a vector made
        of the last values read, and is an upper bound for all unseen candidates.
        """
        count = len(self.ids)
        # Encode the score and id tie-breaker in one sort key: score * count + (count - 1 - position).
        sentinel_keys = bounds[:, None] * count - 1
        best = np.repeat(sentinel_keys, min(k, count), axis=1)
        unseen = np.ones(count, bool)
        active = np.arange(len(queries))
        depth = 0
        while len(active) and unseen.any():
            weights = queries[active]
            next_depth = min(count, 2 * depth + 1)
            top_idx = self.ascending[::-1][
                depth:next_depth, (weights > 0).any(axis=0) | (weights == 0).all()
            ]
            bottom_idx = self.ascending[depth:next_depth, (weights < 0).any(axis=0)]
            visited = np.zeros(count, bool)
            visited[top_idx] = visited[bottom_idx] = True
            new_idx = np.flatnonzero(visited & unseen)
            unseen[new_idx], depth = False, next_depth

            keys = weights @ self.vectors[new_idx].T * count + (count - 1 - new_idx)
            keys[query_ids[active, None] == self.ids[new_idx]] = -math.inf
            best[active] = np.partition(
                np.hstack([best[active], keys]), len(new_idx), axis=1
            )[:, len(new_idx) :]
            self.scored_pairs += keys.size

            threshold = (
                np.maximum(weights, 0) @ self.values[-depth]
                + np.minimum(weights, 0) @ self.values[depth - 1]
            )
            active = active[best[active].min(axis=1) < (threshold + 1) * count]

        query_idx, hit_idx = np.nonzero(best > sentinel_keys)
        keys = best[query_idx, hit_idx]
        positions = count - 1 - (keys % count).astype(np.int64)
        return {
            "query": query_idx,
            "vec_id": self.ids[positions],
            "score": (keys // count).astype(np.int64),
        }


def _prepare_vectors(df: DataFrame) -> DataFrame:
    """Drop invalid rows and add a unique ``row`` key. Blocks hash on this key, so duplicate ids cannot cause skew."""
    typed = df.select(col("vec_id").cast("long"), col("vector").cast("array<bigint>"))
    valid = typed.filter("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
    return stage(valid.withColumn("row", monotonically_increasing_id()))


def _plan_rounds(num_blocks: int, initial_size: int) -> Iterator[range]:
    """Yield exponentially growing ranges of block ids, starting with ``initial_size`` blocks to keep all cores busy."""
    start, end = 0, initial_size
    while start < num_blocks:
        yield range(start, min(end, num_blocks))
        start, end = end, end * _ROUND_GROWTH_FACTOR


def _explode_blocks(blocks: range) -> Column:
    return explode(sequence(lit(blocks[0]), lit(blocks[-1])))


def _rank_top_k(hits: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_row").orderBy(desc("score"), "vec_id")
    )
    return hits.withColumn("rank", rank).filter(col("rank") <= k)


def _search_block_pair(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    if not len(queries) or not len(candidates):
        return pa.table({name: pa.array([], pa.int64()) for name in _RESULT_COLUMNS})
    candidates = candidates.sort_by("vec_id")
    matrix = _to_padded_matrix(
        pa.chunked_array([*queries["vector"].chunks, *candidates["vector"].chunks])
    )
    # Doubles multiply fast and are exact below 2 ** 53; beyond that, fall back to Python integers.
    limit = max(int(matrix.max()), -int(matrix.min())) ** 2 * matrix.shape[1] + 1
    matrix = matrix.astype(float if limit * len(candidates) < 2**53 else object)
    bounds = [
        -math.inf if score is None else max(-limit, min(score, limit))
        for score in queries["floor"].to_pylist()
    ]
    bounds = np.array(bounds, matrix.dtype)

    sorted_lists = SortedLists(candidates["vec_id"].to_numpy(), matrix[len(queries) :])
    query_rows = queries["row"].to_numpy()
    query_ids = queries["vec_id"].to_numpy()
    results = []
    for batch in np.array_split(
        np.arange(len(queries)), math.ceil(len(queries) / _QUERIES_PER_BATCH)
    ):
        hits = sorted_lists.search(query_ids[batch], matrix[batch], k, bounds[batch])
        idx = batch[hits["query"]]
        results.append(
            pa.table(
                [query_rows[idx], query_ids[idx], hits["vec_id"], hits["score"]],
                _RESULT_COLUMNS,
            )
        )
    return pa.concat_tables(results)


def _to_padded_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), max(1, lengths.max())), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix
