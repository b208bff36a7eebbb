"""Tests for quality scoring. The low-quality texts are deliberately corrupted test data."""

import math
import re
import unicodedata
import zlib

import pytest
from pyspark.sql.functions import col, when

from ladderworks.llm.frames import read_corpus
from ladderworks.llm.quality import (
    STATISTICS,
    RuleEnsemble,
    _with_statistics,
    _parse_decision_paths,
    fit_quality_model,
    score_quality,
)
from ladderworks.llm.queries import quality_scores
from tests.llm.support import (
    assert_extra_columns_preserved,
    assert_no_python_udfs,
    documents,
    get_physical_plan,
    generate_text,
    read_stored_rows,
    table,
    with_clashing_columns,
)
from tests.support import collect_tuples


def labels(spark, rows):
    return table(spark, "doc_id long, quality int", rows)


def scores(spark, model, texts) -> list[float]:
    scored_df = score_quality(documents(spark, list(enumerate(texts))), model)
    return [score for _, score in collect_tuples(scored_df, "doc_id", "quality_score")]


def plain_statistics(text: str) -> dict[str, float]:
    words = re.split(r"\s+", text.strip(" "), flags=re.ASCII)
    lines = text.split("\n")

    def char_fraction(category: str, extra_chars: str = "") -> float:
        return sum(
            unicodedata.category(char).startswith(category) or char in extra_chars
            for char in text
        ) / max(len(text), 1)

    return {
        "n_chars": len(text),
        "n_words": len(words),
        "n_lines": len(lines),
        "chars_per_word": len(text) / len(words),
        "words_per_line": len(words) / len(lines),
        "distinct_word_share": len(set(words)) / len(words),
        "stutter_share": sum(
            word == next_word for word, next_word in zip(words, words[1:])
        )
        / len(words),
        "distinct_line_share": len(set(lines)) / len(lines),
        "capital_share": char_fraction("Lu"),
        "digit_share": char_fraction("N"),
        "symbol_share": char_fraction("S", "#%&*@_/\\"),
        "stops_per_word": text.count(".") / len(words),
        "pauses_per_word": sum(map(text.count, ",;:")) / len(words),
        "exclamations_per_word": sum(map(text.count, "!?")) / len(words),
    }


def test_statistics_and_probabilities_match_python_reference(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    texts = [text for (text,) in read_stored_rows(data_dir, "documents", "text")]
    texts += ["", " ", "\nÄ ä ä\tÄ\n\n½ 7 € 😀 a_b\\c; so: what?!", "語 語\n語 語"]
    expected = list(map(plain_statistics, texts))
    stats_df = (
        _with_statistics(documents(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .select(*STATISTICS)
    )
    assert [row.asDict() for row in stats_df.collect()] == expected

    def matches_rule(rule: str, stats: dict) -> bool:
        conditions = [
            condition.removesuffix("D").split() for condition in rule.split(" AND ")
        ]
        return all(
            (stats[name] > float(threshold)) == (op == ">")
            for name, op, threshold in conditions
        )

    model = fit_quality_model(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "labels")
    )
    logits = [
        model.intercept
        + sum(w for rule, w in model.rules.items() if matches_rule(rule, stats))
        for stats in expected
    ]
    assert model.rules and scores(spark, model, texts) == pytest.approx(
        [1 / (1 + math.exp(-logit)) for logit in logits]
    )


def test_parses_each_decision_path_into_rule_with_tightest_bounds():
    debug_string = """
  Tree 0 (weight 1.0):
    If (feature 1 <= 9.5)
     If (feature 1 <= 2.5)
      Predict: 0.0
     Else (feature 1 > 2.5)
      Predict: 1.0
    Else (feature 1 > 9.5)
     If (feature 8 <= 1.0E-4)
      Predict: 1.0
     Else (feature 8 > 1.0E-4)
      Predict: 0.0
  Tree 1 (weight 1.0):
    If (feature 0 <= 3.0)
     Predict: 0.0
"""
    assert list(_parse_decision_paths(debug_string)) == [
        "n_words <= 9.5D",
        "n_words <= 2.5D",
        "n_words <= 9.5D AND n_words > 2.5D",
        "n_words > 9.5D",
        "capital_share <= 0.0001D AND n_words > 9.5D",
        "capital_share > 0.0001D AND n_words > 9.5D",
        "n_chars <= 3.0D",
    ]


def test_matching_rules_add_weights_to_logit(spark):
    rules = {
        "n_words > 3 AND stutter_share > 0.49": -3.0,
        "capital_share > 0.5": -0.5,
        "n_chars <= 0": -1.0,
    }
    actual = scores(
        spark,
        RuleEnsemble(1.0, rules),
        ["fine words", "a a\na b", "ÄÄÄ ÄÄÄ ÄÄÄ B", "", None],
    )
    assert actual == pytest.approx(
        [1 / (1 + math.exp(-logit)) for logit in (1.0, -2.0, -2.5, 0.0, 0.0)]
    )


def test_learns_two_feature_interaction_with_few_rules(spark):
    def make_text(n: int) -> str:
        text = generate_text(n, 100 + n % 7 if n % 2 else 10 + n % 7)
        return text.upper() if n % 4 > 1 else text

    docs_df = documents(
        spark,
        [(n, make_text(n)) for n in range(400)]
        + [(0, make_text(0)), (None, "lost"), (400, None)],
    )
    label_rows = [(n, int(n % 4 != 3)) for n in range(400)] + [
        (0, 1),
        (0, 0),
        (1, None),
        (2, 7),
        (None, 0),
        (999, 0),
    ]
    model = fit_quality_model(
        with_clashing_columns(docs_df), with_clashing_columns(labels(spark, label_rows))
    )
    assert [
        round(score)
        for score in scores(spark, model, map(make_text, range(1000, 1040)))
    ] == [1, 1, 1, 0] * 10
    assert len(model.rules) < 30 and any(" AND " in rule for rule in model.rules)


@pytest.mark.parametrize(
    "known, max_rows, share", [(0, 10, 1 / 2), (3, 10, 4 / 5), (50, 8, 9 / 10)]
)
def test_score_is_constant_when_bounded_sample_is_missing_a_class(
    spark, known, max_rows, share
):
    docs_df = documents(spark, [(n, generate_text(n, 5)) for n in range(known)] * 2)
    model = fit_quality_model(
        docs_df, labels(spark, [(n, 1) for n in range(known)] * 2), max_rows=max_rows
    )
    assert scores(spark, model, ["anything", None]) == pytest.approx([share, share])


def test_identical_features_yield_intercept_only_model(spark):
    model = fit_quality_model(
        documents(spark, [(1, "same"), (2, "same")]), labels(spark, [(1, 0), (2, 1)])
    )
    assert model == RuleEnsemble(0.0, {})


def test_scores_edge_case_rows_without_shuffle(spark):
    rows = [
        (None, "a"),
        (1, "a"),
        (1, "a"),
        (2, generate_text(1, 300_000)),
        (3, " \n "),
    ]
    model = RuleEnsemble(0.0, {"n_words >= 300000 AND distinct_word_share > 0.5": 99.0})
    scored_df = score_quality(with_clashing_columns(documents(spark, rows)), model)
    assert collect_tuples(scored_df, "doc_id", "quality_score") == [
        (None, 0.5),
        (1, 0.5),
        (1, 0.5),
        (2, 1.0),
        (3, 0.5),
    ]
    assert "Exchange" not in get_physical_plan(scored_df)
    assert_no_python_udfs(scored_df)
    assert_extra_columns_preserved(scored_df, "quality_score")
    assert scores(spark, model, []) == []


def test_scores_held_out_documents_without_label_leakage(spark, sample_dir, tmp_path):
    true_labels = dict(read_stored_rows(sample_dir, "labels", "doc_id", "quality"))
    held_out_ids = {
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    flipped_label = when(
        col("doc_id").isin(held_out_ids), 1 - col("quality")
    ).otherwise(col("quality"))
    read_corpus(spark, sample_dir, "labels").withColumn(
        "quality", flipped_label
    ).write.parquet(f"{tmp_path}/labels.parquet")
    read_corpus(spark, sample_dir).repartition(7).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    rows = collect_tuples(quality_scores(spark, sample_dir))
    assert rows == collect_tuples(quality_scores(spark, str(tmp_path)))
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.3)
        for _, _, score, predicted in rows
    )
    assert {
        doc_id
        for doc_id, is_held_out, _, _ in rows
        if is_held_out and doc_id in true_labels
    } == held_out_ids
    assert sum(
        predicted == true_labels[doc_id]
        for doc_id, _, _, predicted in rows
        if doc_id in held_out_ids
    ) >= 0.96 * len(held_out_ids)
