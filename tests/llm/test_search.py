import math
import random
from collections.abc import Collection

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from ladderworks.llm.queries import nearest_embeddings
from ladderworks.llm.search import SortedLists, quantize, top_k
from tests.llm.support import run_reference_sql, table, with_clashing_columns
from tests.support import assert_same_rows, collect_tuples


def vectors(spark, rows):
    return table(spark, "vec_id long, vector array<long>", list(rows))


def brute_force(
    queries: Collection[tuple], candidates: Collection[tuple], k: int
) -> list[tuple]:
    results = []
    for query_id, query in queries:
        scored = [
            (-sum(a * b for a, b in zip(query, candidate)), vec_id)
            for vec_id, candidate in candidates
            if vec_id != query_id
        ]
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(scored)[:k], 1)
        ]
    return sorted(results)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.tuples(*[st.integers(-2, 2)] * 3), min_size=1, max_size=40),
    st.integers(1, 6),
    st.integers(1, 3),
)
def test_early_termination_matches_brute_force_with_ties(rows, k, num_queries):
    matrix = np.array(rows, float)
    ids = np.arange(len(rows))
    actual = SortedLists(ids, matrix).search(ids[:num_queries], matrix[:num_queries], k)
    expected = brute_force(
        list(enumerate(rows[:num_queries])), list(enumerate(rows)), k
    )
    assert sorted(zip(*actual.values())) == sorted(
        (query_id, vec_id, score) for query_id, _, vec_id, score in expected
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.tuples(*[st.integers(-2, 2)] * 3), min_size=1, max_size=40),
    st.integers(1, 6),
    st.integers(-13, 13),
)
def test_min_score_prunes_only_lower_scores(rows, k, min_score):
    matrix = np.array(rows, float)
    ids = np.arange(len(rows))
    actual = SortedLists(ids, matrix).search(
        ids[:1], matrix[:1], k, np.array([float(min_score)])
    )
    expected = brute_force([(0, rows[0])], list(enumerate(rows)), k)
    assert sorted(zip(*actual.values())) == sorted(
        (0, vec_id, score) for *_, vec_id, score in expected if score >= min_score
    )


def test_block_below_min_score_is_pruned_after_one_step():
    index = SortedLists(
        np.arange(5_000),
        np.random.default_rng(1).integers(-9, 10, (5_000, 16)).astype(float),
    )
    actual = index.search(np.array([-1]), np.ones((1, 16)), 5, np.array([200.0]))
    assert len(actual["vec_id"]) == 0 and index.scored_pairs <= 16


def test_min_scores_stay_exact_across_blocks_with_mixed_magnitudes(spark):
    rows = [
        (n, [sign * (2**30 + n) if n % 4 == 0 else n % 3, 1])
        for n, sign in enumerate([1] * 6 + [-1] * 6)
    ]
    result_df = top_k(vectors(spark, rows), vectors(spark, rows), 2, block_rows=1)
    assert collect_tuples(result_df) == brute_force(rows, rows, 2)


def test_search_terminates_early_for_sparse_query():
    index = SortedLists(
        np.arange(20_000),
        np.random.default_rng(1).integers(-999, 999, (20_000, 32)).astype(float),
    )
    index.search(np.array([-1]), np.array([[9.0, -7.0] + [0.0] * 30]), 5)
    assert index.scored_pairs < 2_000


def test_batched_sparse_queries_score_only_their_own_candidates():
    rng = np.random.default_rng(1)
    candidates = rng.integers(-999, 999, (20_000, 32)).astype(float)
    queries = np.zeros((128, 32))
    for query in queries[1:]:
        query[rng.choice(32, 2, replace=False)] = rng.choice([-9, -7, 5, 8], 2)
    queries[0] = candidates[0]
    index = SortedLists(np.arange(20_000), candidates)
    actual = index.search(np.full(128, -1), queries, 5)
    assert index.scored_pairs < 0.1 * 128 * 20_000
    expected_ids = np.argsort(-queries @ candidates.T, axis=1, kind="stable")[:, :5]
    assert sorted(zip(actual["query"], actual["vec_id"])) == sorted(
        (n, vec_id) for n, row in enumerate(expected_ids) for vec_id in row
    )


def test_score_is_exact_within_bigint_range_and_raises_on_overflow(spark):
    query_df = vectors(spark, [(1, [2**31, 1])])
    assert collect_tuples(top_k(query_df, vectors(spark, [(2, [2**32, -1])]), 1)) == [
        (1, 1, 2, 2**63 - 1)
    ]
    with pytest.raises(Exception, match="OverflowError"):
        top_k(query_df, vectors(spark, [(2, [2**32, 0])]), 1).collect()


@pytest.mark.parametrize("block_rows", [7, 1000])
def test_results_are_independent_of_block_size(spark, block_rows):
    rng = random.Random(1)
    candidates = {
        n: [1, 1, 1, 1] if n % 3 == 0 else [rng.randint(-3, 3) for _ in range(4)]
        for n in range(90)
    }
    queries = {n: vector for n, vector in candidates.items() if n % 4 == 0}
    result_df = top_k(
        vectors(spark, queries.items()),
        vectors(spark, candidates.items()),
        5,
        block_rows=block_rows,
    )
    assert collect_tuples(result_df) == brute_force(
        queries.items(), candidates.items(), 5
    )


def test_handles_edge_case_vectors(spark):
    valid_rows = {
        1: [2, 5],
        2: [],
        3: [0, 0, 0],
        4: [3],
        5: [2**30 + 1, -7, 1],
        6: [2**30 + 3, 1],
    }
    valid_rows = [*valid_rows.items(), (1, [2, 5]), (1, [1, 9])]
    invalid_rows = [(None, [9, 9]), (7, None), (8, [1, None])]
    vectors_df = with_clashing_columns(vectors(spark, [*valid_rows, *invalid_rows]))
    assert collect_tuples(top_k(vectors_df, vectors_df, 10)) == brute_force(
        valid_rows, valid_rows, 10
    )


def test_skewed_ids_do_not_drop_vectors(spark):
    rng = random.Random(2)
    rows = [
        (n if n % 3 else 0, [rng.randint(-9, 9) for _ in range(4)]) for n in range(90)
    ]
    result_df = top_k(vectors(spark, rows[:20]), vectors(spark, rows), 5, block_rows=7)
    assert collect_tuples(result_df) == brute_force(rows[:20], rows, 5)


def test_empty_input_or_self_match_returns_no_rows(spark):
    empty_df = vectors(spark, [])
    single_df = vectors(spark, [(1, [1])])
    assert [
        top_k(*inputs, 3).collect()
        for inputs in [
            (empty_df, single_df),
            (single_df, empty_df),
            (single_df, single_df),
        ]
    ] == [[], [], []]


def test_quantize_rounds_down_and_returns_null_for_non_finite_values(spark):
    rows = [
        [0.5, -0.001, 0.001],
        [],
        None,
        [1.0, None],
        [math.nan],
        [math.inf],
        [-math.inf],
    ]
    embeddings_df = table(spark, "n int, embedding array<float>", list(enumerate(rows)))
    actual = embeddings_df.select("n", quantize(col("embedding"))).collect()
    assert [vector for _, vector in sorted(actual)] == [[128, -1, 0], [], *[None] * 5]


def test_nearest_embeddings_match_reference_sql(spark, sample_dir):
    expected = run_reference_sql("nearest_embeddings", sample_dir, "embeddings")
    assert_same_rows(nearest_embeddings(spark, sample_dir), expected)
