"""Approximate nearest neighbour search over sparse vectors by cosine similarity.

Cosine similarity is dominated by the vectors' largest components. Vectors are therefore sorted by their top
dimensions and split into evenly sized blocks, and each block is searched by brute force with one matrix product.
Multiple orderings, each breaking near ties differently, recover neighbours separated by a block boundary. Unlike hash
buckets, blocks keep their size no matter how many vectors are similar. The cost is linear in the number of vectors
when they have clearly dominant components, and approaches that of a brute-force search as their weights even out.

A vector is a row with an ``id`` and the parallel arrays ``dimensions`` (bigint) and ``weights`` (positive).
"""

import logging
import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, xxhash64

from ladderworks.operators.skew import skew_join
from ladderworks.operators.timeline import Timeline
from ladderworks.sources.scratch import checkpoint_rows

log = logging.getLogger(__name__)

_PAIRS_SCHEMA = "id STRING, neighbor STRING, similarity DOUBLE"
_ORDERINGS_PER_PASS = 3
_SORT_KEY_ENTRIES = 4
# Each ordering scales every dimension by a pseudorandom factor between 1 and this value.
_MAX_JITTER = 2.0
# Beyond this block size, extra search budget adds more blocks rather than larger ones, to keep tasks small.
_VECTORS_PER_TASK = 4096
_NUM_PROBES = 256


def nearest_neighbors(
    vectors_df: DataFrame, k: int, min_block_size: int, min_quality: float
) -> DataFrame:
    """Return ``k`` ``neighbor`` rows per ``id``, each with its ``neighbor_rank`` and exact ``similarity``.

    Blocking accuracy depends on the data, so it is measured on a fixed number of probes compared against all vectors.
    The search stops once the probes' total similarity reaches the fraction ``min_quality`` of that of their true
    neighbours. Until then, each pass is refined with two-hop neighbours, and the next gets four times the budget.
    Once a pass would cost as much as comparing all pairs, the search falls back to brute force, so it always terminates.
    """
    vectors_df = checkpoint_rows(vectors_df.select("id", "dimensions", "weights"))
    num_vectors = vectors_df.count()
    budget = max(min_block_size, k + 1)
    search = _make_searcher(k)
    neighbors_df = None
    meets_quality = None
    orderings = range(0)
    while _ORDERINGS_PER_PASS * budget < num_vectors:
        meets_quality = meets_quality or _make_quality_check(
            vectors_df, search, k, min_quality
        )
        block_size = min(budget, max(min_block_size, k + 1, _VECTORS_PER_TASK))
        orderings = range(
            orderings.stop, orderings.stop + _ORDERINGS_PER_PASS * budget // block_size
        )
        blocks = _assign_blocks(vectors_df, num_vectors, orderings, block_size).groupBy(
            "ordering", "block"
        )
        pairs_df = blocks.applyInArrow(
            lambda block: search(block, block), _PAIRS_SCHEMA
        )
        neighbors_df = checkpoint_rows(
            _top_neighbors(
                (
                    pairs_df
                    if neighbors_df is None
                    else pairs_df.union(neighbors_df.select(pairs_df.columns))
                ),
                k,
            )
        )
        if meets_quality(neighbors_df):
            return neighbors_df
        neighbors_df = checkpoint_rows(
            _top_neighbors(
                _two_hop_neighbors(neighbors_df, vectors_df).union(
                    neighbors_df.select(pairs_df.columns)
                ),
                k,
            )
        )
        if meets_quality(neighbors_df):
            return neighbors_df
        budget *= 4
    return _top_neighbors(
        _search_block_pairs(
            vectors_df, max(1, math.ceil(num_vectors / _VECTORS_PER_TASK)), search
        ),
        k,
    )


def _make_quality_check(
    vectors_df: DataFrame, search: Callable, k: int, min_quality: float
) -> Callable[[DataFrame], bool]:
    probes = (
        vectors_df.withColumn("lot", xxhash64("id"))
        .orderBy("lot")
        .limit(_NUM_PROBES)
        .toArrow()
    )
    is_probe = xxhash64("id") <= max(probes["lot"].to_pylist())
    exact_total = _total_similarity(
        _top_neighbors(_search_all(vectors_df, probes, search), k)
    )

    def meets_quality(neighbors_df: DataFrame) -> bool:
        approx_total = _total_similarity(neighbors_df.filter(is_probe))
        log.info(
            "neighbour search: similarity %.1f of %.1f on the probes",
            approx_total,
            exact_total,
        )
        return approx_total >= min_quality * exact_total

    return meets_quality


def _two_hop_neighbors(neighbors_df: DataFrame, vectors_df: DataFrame) -> DataFrame:
    """Pair each vector with its neighbours' neighbours, computing similarity exactly as the block search does."""
    adjacency_df = neighbors_df.groupBy(col("id").alias("neighbor")).agg(
        expr("collect_list(neighbor) AS further")
    )
    two_hop_df = skew_join(neighbors_df, adjacency_df, ["neighbor"]).selectExpr(
        "id", "explode(further) AS neighbor"
    )
    with_norms_df = vectors_df.withColumn(
        "square", expr("aggregate(weights, 0D, (sum, w) -> sum + double(w) * w)")
    )
    candidates_df = with_norms_df.selectExpr(
        "id AS neighbor",
        "map_from_arrays(dimensions, weights) AS other",
        "square AS its_square",
    )
    pairs_df = skew_join(
        checkpoint_rows(two_hop_df.filter("id <> neighbor").distinct()),
        candidates_df,
        ["neighbor"],
    ).join(with_norms_df, "id")
    products_sql = "zip_with(dimensions, weights, (d, w) -> double(w) * coalesce(try_element_at(other, d), 0))"
    cosine_sql = f"least(aggregate({products_sql}, 0D, (sum, p) -> sum + p) / sqrt(square * its_square), 1D)"
    return pairs_df.selectExpr("id", "neighbor", f"{cosine_sql} AS similarity")


def _search_block_pairs(
    vectors_df: DataFrame, num_blocks: int, search: Callable
) -> DataFrame:
    """Run a brute-force search by comparing every block of vectors with every block."""
    own_block_sql = f"pmod(hash(id), {num_blocks})"
    all_blocks_sql = f"explode(sequence(0, {num_blocks - 1}))"
    queries = vectors_df.selectExpr(
        "*", f"{own_block_sql} AS asking", f"{all_blocks_sql} AS asked"
    ).groupBy("asking", "asked")
    candidates = vectors_df.selectExpr(
        "*", f"{all_blocks_sql} AS asking", f"{own_block_sql} AS asked"
    ).groupBy("asking", "asked")
    return queries.cogroup(candidates).applyInArrow(search, _PAIRS_SCHEMA)


def _assign_blocks(
    vectors_df: DataFrame, num_vectors: int, orderings: range, block_size: int
) -> DataFrame:
    """Assign each vector to one ``block`` per ``ordering``. Blocks hold ``block_size`` to twice that many vectors."""
    hash_sql = "xxhash64(d, ordering)"
    jittered_entry_sql = f"struct(-w * pow({_MAX_JITTER}, pmod({hash_sql}, 1024) / 1024) AS weight, {hash_sql} AS name)"
    sort_key_sql = f"slice(sort_array(zip_with(dimensions, weights, (d, w) -> {jittered_entry_sql})), 1, {_SORT_KEY_ENTRIES}).name"
    replicated_df = vectors_df.withColumn(
        "ordering", explode(lit(list(orderings)))
    ).withColumn("largest", expr(sort_key_sql))
    numbered_df = (
        Timeline.of(replicated_df, ["ordering"], ["largest", "id"])
        .numbered("place")
        .rows
    )
    block_sql = f"least((place - 1) DIV {block_size}, {max(num_vectors // block_size - 1, 0)}) AS block"
    return numbered_df.selectExpr("ordering", block_sql, *vectors_df.columns)


def _search_all(vectors_df: DataFrame, probes: pa.Table, search: Callable) -> DataFrame:
    def search_batches(batches):
        for batch in batches:
            yield from search(probes, pa.Table.from_batches([batch])).to_batches()

    return vectors_df.mapInArrow(search_batches, _PAIRS_SCHEMA)


def _top_neighbors(pairs_df: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` distinct neighbours per id. Duplicate pairs share a rank, so they are counted once."""
    rank = expr(
        "dense_rank() OVER (PARTITION BY id ORDER BY similarity DESC, neighbor)"
    )
    return (
        pairs_df.withColumn("neighbor_rank", rank)
        .filter(f"neighbor_rank <= {k}")
        .distinct()
    )


def _total_similarity(pairs_df: DataFrame) -> float:
    return pairs_df.agg(F.sum("similarity")).first()[0]


def _make_searcher(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Build a function that finds the ``k`` nearest candidates for each query, excluding the query itself.

    The function is a closure so that it is serialised by value and executors do not need this package installed.
    """

    def to_coo(vectors: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        dimensions = vectors["dimensions"].combine_chunks()
        weights = vectors["weights"].combine_chunks()
        row_indices = dimensions.value_parent_indices().to_numpy()
        return (
            row_indices,
            dimensions.flatten().to_numpy(),
            weights.flatten().to_numpy().astype(np.float64),
        )

    def to_dense(
        row_indices: np.ndarray,
        dimensions: np.ndarray,
        weights: np.ndarray,
        shared_dims: np.ndarray,
    ) -> np.ndarray:
        mask = np.isin(dimensions, shared_dims)
        dense = np.zeros((row_indices[-1] + 1, len(shared_dims)))
        dense[row_indices[mask], np.searchsorted(shared_dims, dimensions[mask])] = (
            weights[mask]
        )
        return dense

    def cosine_similarity(left: tuple, right: tuple) -> np.ndarray:
        shared_dims = np.intersect1d(left[1], right[1])
        squared_norms = [
            np.bincount(row_indices, weights * weights)
            for row_indices, _, weights in (left, right)
        ]
        return np.minimum(
            to_dense(*left, shared_dims)
            @ to_dense(*right, shared_dims).T
            / np.sqrt(np.outer(*squared_norms)),
            1.0,
        )

    def search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        candidates = candidates.sort_by("id")
        index_by_id = {
            candidate_id: index
            for index, candidate_id in enumerate(candidates["id"].to_pylist())
        }
        candidates_coo = to_coo(candidates)
        num_neighbors = min(k, candidates.num_rows)
        results = []
        # Batch a few hundred queries at a time to keep the similarity matrix small even for the largest block.
        for batch_indices in np.array_split(
            np.arange(queries.num_rows), queries.num_rows // 256 + 1
        ):
            batch = queries.take(batch_indices)
            similarities = cosine_similarity(to_coo(batch), candidates_coo)
            for row, query_id in enumerate(batch["id"].to_pylist()):
                if query_id in index_by_id:
                    similarities[row, index_by_id[query_id]] = -1.0
            row_indices = np.repeat(np.arange(batch.num_rows), num_neighbors)
            top_indices = np.argpartition(-similarities, num_neighbors - 1, axis=1)[
                :, :num_neighbors
            ].ravel()
            pairs = [
                batch["id"].take(row_indices),
                candidates["id"].take(top_indices),
                similarities[row_indices, top_indices],
            ]
            results.append(
                pa.table(pairs, ["id", "neighbor", "similarity"]).filter(
                    similarities[row_indices, top_indices] >= 0
                )
            )
        return pa.concat_tables(results)

    return search
