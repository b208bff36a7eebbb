"""Compare lexical ranking with brute-force scoring of every item-document pair. All texts are synthetic."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ladderworks.llm.lexical import (
    ItemScorer,
    guarded,
    rank_documents,
    build_term_automaton,
)
from ladderworks.llm.queries import benchmark_rankings
from tests.llm.support import (
    documents,
    generate_text,
    run_reference_sql,
    table,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_tuples


def make_items_df(spark, rows: list[tuple]):
    return table(spark, "item_id long, text string", rows)


def rank_brute_force(
    docs: list[tuple],
    items: list[tuple],
    k: int = 10,
    k1_tenths: int = 8,
    b_percent: int = 75,
):
    def tokenize(text: str | None) -> list[bytes]:
        return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())

    doc_term_counts = [
        (doc_id, Counter(tokenize(text))) for doc_id, text in docs if tokenize(text)
    ]
    total_terms = sum(tf.total() for _, tf in doc_term_counts)
    doc_freq = Counter(term for _, tf in doc_term_counts for term in tf)

    def score_term(term: bytes, tf: Counter) -> int:
        length_norm = (
            100
            - b_percent
            + b_percent * tf.total() * len(doc_term_counts) // total_terms
        )
        idf = math.floor(
            1000 * math.log((2 * len(doc_term_counts) + 2) / (2 * doc_freq[term] + 1))
        )
        return idf * (10**9 * tf[term] // (1000 * tf[term] + k1_tenths * length_norm))

    ranked = []
    for item_id, text in set(items):
        scores = [
            (doc_id, sum(score_term(term, tf) for term in tokenize(text) if term in tf))
            for doc_id, tf in doc_term_counts
        ]
        matches = sorted(
            (row for row in scores if row[1] > 0),
            key=lambda row: (-row[1], row[0] is None, row[0] or 0),
        )
        ranked += [(item_id, rank, *row) for rank, row in enumerate(matches[:k], 1)]
    return Counter(ranked)


def test_automaton_matches_whole_terms_only():
    automaton, postings = build_term_automaton([(7, "An an, ÉTÉ"), (8, "an anna")])
    hits = [
        term_id
        for _, term_id in automaton.iter(
            guarded("AN an_anna banana été ÉtÉ an\u00a0an an".encode())
        )
    ]
    assert hits == [0, 0, 2, 1, 0]
    assert postings == [[(0, 2), (1, 1)], [(0, 1)], [(1, 1)]]


@pytest.mark.parametrize(
    "k, k1, b, block_bytes",
    [(10, 0.8, 0.75, 2**20), (3, 1.2, 1.0, 700), (1, 0.0, 0.0, 2**20)],
)
def test_rankings_match_brute_force_bm25(spark, k, k1, b, block_bytes):
    rng = random.Random(1)
    docs = [
        (rng.randrange(-99, 999), generate_text(n % 150, n % 50, "aB1é-"))
        for n in range(300)
    ]
    items = [(n, generate_text(n + 999, n % 12, "Ab1é_")) for n in range(40)]
    options = {"k": k, "k1": k1, "b": b, "block_bytes": block_bytes}
    ranked_df = rank_documents(
        documents(spark, docs).repartition(3), make_items_df(spark, items), **options
    )
    assert Counter(collect_tuples(ranked_df)) == rank_brute_force(
        docs, items, k, round(10 * k1), round(100 * b)
    )


@pytest.mark.parametrize(
    "shares, weight, in_matrix",
    [
        ([0, 0, 0], 7, 0),
        ([1, 0, 1], 7, 2),
        ([1, 1, 1], 7, 3),
        ([1, 1, 1], 2**40 + 1, 0),
    ],
)
def test_scores_are_exact_for_common_and_rare_terms(shares, weight, in_matrix):
    scorer = ItemScorer(
        2, *map(np.array, ([2, 1, 1], [0, 1, 0, 1], [weight, 3, 5, 2], shares))
    )
    batch = pa.record_batch({"terms": [[0, 1, 2], [], [2]]})
    scores = scorer.scores(batch, np.array([999_999, 10, 100, 1]))
    assert scores.tolist() == [
        [999_999 * weight + 50, 999_999 * 3 + 200],
        [0, 0],
        [0, 2],
    ]
    assert len(scorer.matrix) - 1 == in_matrix


def test_breaks_ties_by_smallest_id_regardless_of_read_order(spark):
    docs_df = spark.range(30_000, 0, -1, 1).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 'red fox', 'blue') AS text"
    )
    ranked_df = rank_documents(
        docs_df, make_items_df(spark, [(n, "fox") for n in range(100)]), k=2
    )
    assert Counter(collect_tuples(ranked_df, "rank", "doc_id")) == {
        (1, 3): 100,
        (2, 6): 100,
    }


def test_handles_edge_case_rows(spark):
    docs = [
        (None, "fox"),
        (2**63 - 1, "fox"),
        (1, "fox"),
        (1, "fox"),
        (2, None),
        (3, ""),
        (4, "?!"),
        (5, "\x00😀 owl"),
    ]
    docs.append((6, "filler " * 300_000 + "needle"))
    items = [
        (1, "Fox fox"),
        (1, "Fox fox"),
        (1, "😀"),
        (None, "needle"),
        (2, None),
        (3, "..."),
        (4, "absent"),
    ]
    ranked_df = rank_documents(
        *map(
            with_clashing_columns, (documents(spark, docs), make_items_df(spark, items))
        )
    )
    assert Counter(collect_tuples(ranked_df)) == rank_brute_force(docs, items)
    assert collect_tuples(
        ranked_df.filter("item_id IS NULL OR rank > 2"), "rank", "doc_id"
    ) == [(1, 6), (3, 2**63 - 1), (4, None)]


@pytest.mark.parametrize(
    "docs, items", [([], [(1, "fox")]), ([(1, "fox")], []), ([(1, "fox")], [(1, "?")])]
)
def test_returns_no_rows_when_either_input_has_no_terms(spark, docs, items):
    assert (
        collect_tuples(
            rank_documents(documents(spark, docs), make_items_df(spark, items))
        )
        == []
    )


def test_benchmark_rankings_match_reference_sql(spark, sample_dir):
    expected = run_reference_sql(
        "benchmark_rankings", sample_dir, "documents", "benchmark"
    )
    assert_same_rows(benchmark_rankings(spark, sample_dir), expected)
