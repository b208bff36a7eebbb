import math
import zlib
from collections import Counter, defaultdict
from statistics import fmean

import pytest
from pyspark.sql.functions import col, expr, when

from ladderworks.llm.frames import read_corpus
from ladderworks.llm.language import (
    fit_language_model,
    identify_languages,
    filter_identified,
)
from ladderworks.llm.queries import language_predictions
from tests.llm.support import (
    assert_extra_columns_preserved,
    documents,
    generate_text,
    read_stored_rows,
    table,
    with_clashing_columns,
)
from tests.support import collect_tuples


def make_labelled_df(spark, rows):
    return table(spark, "lang string, text string", rows)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        ("aa", "mimi mimi mimi lala"),
        ("bb", "mimi rörö rörö rörö"),
        ("cc", "tutu"),
        ("cc", "tutu"),
    ]
    return fit_language_model(
        with_clashing_columns(
            make_labelled_df(spark, [*rows, (None, "zz"), ("dd", None), ("ee", "12")])
        )
    )


def collect_predictions(spark, model, texts):
    predictions_df = identify_languages(documents(spark, list(enumerate(texts))), model)
    return [
        (language, score)
        for _, language, score in collect_tuples(
            predictions_df, "doc_id", "lang_pred", "lang_score"
        )
    ]


def test_trains_only_on_labelled_texts_with_letters(model):
    assert model.languages == ["aa", "bb", "cc"] and sorted(model.words) == [
        "lala",
        "mimi",
        "rörö",
        "tutu",
    ]


def test_known_word_is_scored_by_per_language_frequency(spark, model):
    # The rarest training feature is one of 20 bigrams, so unseen features get a smoothed frequency of 1 / 200.
    assert collect_predictions(spark, model, ["MIMI, 42"]) == [
        ("aa", pytest.approx(0.75 / (0.75 + 0.25 + 1 / 200)))
    ]


def test_unknown_word_backs_off_to_shorter_ngrams(spark, model):
    assert [
        language
        for language, _ in collect_predictions(
            spark, model, ["xlalax", "xrörx", "xtux", "xöx"]
        )
    ] == [
        "aa",
        "bb",
        "cc",
        "bb",
    ]


def test_uses_only_longest_known_ngrams(spark, model):
    assert collect_predictions(spark, model, ["öxöxöxöxöxtutuxö"])[0][0] == "cc"


def test_handles_edge_case_texts(spark, model):
    unknown_script_prediction = ("aa", pytest.approx(1 / 3))
    predictions = collect_predictions(
        spark, model, [None, "", "12 ... ́", "語", "tutu " * 300_000, "tutu"]
    )
    assert predictions[:4] == [("und", 0.0)] * 3 + [unknown_script_prediction]
    assert predictions[4] == ("cc", pytest.approx(predictions[5][1]))


def test_preserves_rows_and_columns(spark, model):
    docs_df = with_clashing_columns(
        documents(
            spark, [(None, "tutu"), (1, "lala"), (1, "lala"), (2, None), (3, "語")]
        )
    )
    predictions_df = identify_languages(docs_df, model)
    assert collect_tuples(predictions_df, "doc_id", "lang_pred") == [
        (None, "cc"),
        (1, "aa"),
        (1, "aa"),
        (2, "und"),
        (3, "aa"),
    ]
    assert_extra_columns_preserved(predictions_df, "lang_pred", "lang_score")
    assert collect_tuples(filter_identified(docs_df, model), "doc_id") == [
        (None,),
        (1,),
        (1,),
    ]
    assert_extra_columns_preserved(filter_identified(docs_df, model))


def test_handles_empty_tables(spark, model):
    empty_model = fit_language_model(make_labelled_df(spark, []))
    assert collect_predictions(spark, model, []) == []
    assert collect_predictions(spark, empty_model, ["word"]) == [("und", 0.0)]
    assert collect_tuples(
        filter_identified(documents(spark, [(1, "word"), (2, "1")]), empty_model)
    ) == [(1, "word")]


@pytest.mark.parametrize(
    "bound, most_texts",
    [({"max_rows": 10}, 10), ({"max_bytes": 100}, math.ceil(100 / 12))],
)
def test_training_sample_is_bounded_and_covers_all_languages(spark, bound, most_texts):
    rows = [
        ("common", generate_text(n, 9).replace(" ", "")[:12]) for n in range(500)
    ] + [("rare", "z" * 12)]
    fitted_model = fit_language_model(make_labelled_df(spark, rows), **bound)
    assert (
        fitted_model.languages == ["common", "rare"]
        and len(fitted_model.words) <= most_texts
    )


def test_oversized_text_does_not_exhaust_sample_budget(spark):
    rows = [
        (language, f"{language}{letter}")
        for language in ("aa", "bb")
        for letter in "cdefghij"
    ]
    fitted_model = fit_language_model(
        make_labelled_df(spark, [*rows, ("aa", "huge " * 50_000)]), max_bytes=1000
    )
    assert sorted(fitted_model.words) == [*(word for _, word in rows), "huge"]


def test_classifies_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    true_labels = dict(read_stored_rows(sample_dir, "documents", "doc_id", "lang"))
    held_out_ids = {
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    corrupted_label = when(col("doc_id").isin(held_out_ids), "wrong").otherwise(
        col("lang")
    )
    read_corpus(spark, sample_dir).withColumn("lang", corrupted_label).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    rows = language_predictions(spark, str(tmp_path)).collect()
    assert (
        len(rows) == len(true_labels)
        and {row.doc_id for row in rows if row.held_out} == held_out_ids
    )
    assert all(0 <= row.score <= 1 and row.lang_pred != "wrong" for row in rows)
    assert sum(
        row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out
    ) >= 0.97 * len(held_out_ids)


def test_scores_match_per_word_reference(spark):
    alphabets = {"aa": "abcde", "bb": "cdefg", "cc": "aeghé"}
    rows = [
        (lang, generate_text(seed, 40, letters))
        for lang, letters in alphabets.items()
        for seed in range(3)
    ]
    texts = [
        generate_text(n + 50, n % 9 + 1, letters)
        for n, letters in enumerate([*alphabets.values(), "abgxy", "xyz"] * 12)
    ]

    def extract_features(word: str, length: int) -> list[str]:
        padded = f" {word} " if length > 1 else word
        return (
            [padded[n : n + length] for n in range(len(padded) - length + 1)]
            if length
            else [word]
        )

    counts = defaultdict(Counter)
    for lang, text in rows:
        for length in range(5):
            counts[lang, length].update(
                feature
                for word in text.split()
                for feature in extract_features(word, length)
            )
    unseen_frequency = (
        min(
            min(lang_counts.values()) / lang_counts.total()
            for lang_counts in counts.values()
        )
        / 10
    )

    def log_frequency(word: str, lang: str) -> float:
        for length in (0, 4, 3, 2, 1):
            lang_counts = counts[lang, length]
            if known_features := [
                feature
                for feature in extract_features(word, length)
                if any(counts[label, length][feature] for label in alphabets)
            ]:
                return fmean(
                    math.log(
                        lang_counts[feature] / lang_counts.total() or unseen_frequency
                    )
                    for feature in known_features
                )
        return 0

    predictions = collect_predictions(
        spark, fit_language_model(make_labelled_df(spark, rows)), texts
    )
    for text, (predicted_lang, score) in zip(texts, predictions, strict=True):
        likelihoods = {
            lang: math.exp(fmean(log_frequency(word, lang) for word in text.split()))
            for lang in alphabets
        }
        assert (
            likelihoods[predicted_lang]
            == pytest.approx(max(likelihoods.values()))
            == score * sum(likelihoods.values())
        )


@pytest.mark.parametrize("variants", [3, 30])
def test_filter_keeps_regional_variants_and_drops_unknown_languages(
    spark, sample_dir, variants
):
    regional_label = expr(f"if(lang = 'en', concat('en-', doc_id % {variants}), lang)")
    docs_df = read_corpus(spark, sample_dir).withColumn("lang", regional_label)
    fitted_model = fit_language_model(docs_df.filter("doc_id % 7 > 0"))
    english_df = docs_df.filter("lang LIKE 'en%'").select("doc_id", "text")
    unknown_lang_df = documents(
        spark,
        [
            (-1, generate_text(1, 50, "αβγδεζηθ")),
            (-2, generate_text(2, 50, "qxzkjvwp")),
        ],
    )
    assert collect_tuples(
        filter_identified(english_df.union(unknown_lang_df), fitted_model), "doc_id"
    ) == collect_tuples(english_df, "doc_id")


def test_filter_uses_shorter_ngrams_for_large_alphabets(spark):
    letters = "".join(map(chr, range(0x4E00, 0x4F00)))
    fitted_model = fit_language_model(
        make_labelled_df(
            spark,
            [
                ("zz", generate_text(1, 2000, letters)),
                ("aa", generate_text(1, 2000, "abcd")),
            ],
        )
    )
    assert fitted_model.familiar_lengths == [4, 1]
    assert (
        filter_identified(
            documents(spark, [(1, generate_text(2, 30, letters))]), fitted_model
        ).count()
        == 1
    )
