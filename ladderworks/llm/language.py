"""Word-based language identification with backoff to character n-grams (based on Jauhiainen et al., 2016).

A word in any language's vocabulary is scored by its log frequency in each language. An out-of-vocabulary (OOV) word
gets the mean score of its known n-grams, at the longest length that has any. A text's score is the mean over its words.

Unknown languages are detected using only the top language's coverage of the text. Its margin over the other languages
would not work, because closely related languages and regional variants of one language leave no margin.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    desc,
    explode,
    expr,
    isnotnull,
    least,
    lit,
    octet_length,
    xxhash64,
)

from ladderworks.llm.batches import iter_strings, index_pieces, limit_batch_bytes
from ladderworks.llm.frames import restore_columns, stash_columns, expand_struct
from ladderworks.sources.scratch import stage

UNDETERMINED = "und"

_LETTER = r"\p{L}"
_WORD = regex.compile(r"\p{L}[\p{L}\p{M}]*")

# The fraction of n-grams seen only once estimates the rate of unseen n-grams in new text (Good, 1953).
_MAX_UNSEEN_RATE = 0.1


@dataclass(frozen=True)
class LanguageModel:
    """Feature ids for ``words`` and ``ngrams``, plus each language's observed feature ids and their ``gains``.

    A gain is the log frequency relative to an unseen feature, which is assigned a tenth of the lowest observed frequency.
    ``familiar_lengths`` holds, per language, the longest n-gram length for which its sample has near-complete coverage.
    """

    languages: list[str]
    words: dict[str, int]
    ngrams: dict[str, int]
    gains: list[tuple[np.ndarray, np.ndarray]]
    longest_ngram: int
    familiar_lengths: list[int]

    def predict(self, texts: pa.Array, min_fit: float = 0) -> pa.StructArray:
        words, token_ids, offsets = index_pieces(
            map(str.lower, iter_strings(texts)), _WORD.findall
        )
        word_features = [self._evidence(word) for word in words]
        feature_counts = np.fromiter(map(len, word_features), np.int64)
        feature_ids = np.array(
            [feature_id for features in word_features for feature_id in features],
            np.int64,
        )
        word_indices = np.repeat(np.arange(len(words)), feature_counts)
        lengths = np.diff(offsets)
        text_indices = np.repeat(np.arange(len(texts)), lengths)

        mean_scores = np.zeros((len(texts), max(1, len(self.languages))))
        for lang_idx, (seen_ids, gains) in enumerate(self.gains):
            feature_gains = np.zeros(len(self.words) + len(self.ngrams))
            feature_gains[seen_ids] = gains
            word_scores = np.bincount(
                word_indices, feature_gains[feature_ids], len(words)
            ) / np.maximum(feature_counts, 1)
            mean_scores[:, lang_idx] = np.bincount(
                text_indices, word_scores[token_ids], len(texts)
            ) / np.maximum(lengths, 1)

        is_identified = (lengths > 0) & bool(self.languages)
        if min_fit:
            is_oov = np.array([word not in self.words for word in words], bool)
            covered_counts = np.bincount(text_indices, ~is_oov[token_ids], len(texts))
            for text_idx in np.flatnonzero(
                is_identified & (covered_counts < min_fit * lengths)
            ):
                oov_words = [
                    words[i]
                    for i in token_ids[offsets[text_idx] : offsets[text_idx + 1]]
                    if is_oov[i]
                ]
                covered_counts[text_idx] += self._familiarity(
                    oov_words, mean_scores[text_idx].argmax()
                )
            is_identified &= covered_counts >= min_fit * lengths
        predictions = np.where(
            is_identified, mean_scores.argmax(axis=1), len(self.languages)
        )
        confidence = is_identified / np.exp(
            mean_scores - mean_scores.max(axis=1, keepdims=True)
        ).sum(axis=1)
        labels = pa.array([*self.languages, UNDETERMINED])
        return pa.StructArray.from_arrays(
            [labels.take(predictions), pa.array(confidence)],
            ["lang_pred", "lang_score"],
        )

    def _evidence(self, word: str) -> list[int]:
        if word in self.words:
            return [self.words[word]]
        for length in range(self.longest_ngram, 0, -1):
            if known_ids := [
                ngram_id
                for ngram_id in map(self.ngrams.get, _ngrams(word, length))
                if ngram_id is not None
            ]:
                return known_ids
        return []

    def _familiarity(self, words: list[str], lang_idx: int) -> float:
        """Sum, over all words, the fraction of each word's n-grams observed in the language."""
        ngrams = [
            _ngrams(word, min(self.familiar_lengths[lang_idx], len(word) + 2))
            for word in words
        ]
        ngram_ids = [
            self.ngrams.get(ngram, -1)
            for word_ngrams in ngrams
            for ngram in word_ngrams
        ]
        ngram_counts = np.fromiter(map(len, ngrams), np.int64)
        return np.isin(ngram_ids, self.gains[lang_idx][0], kind="table") @ np.repeat(
            1 / ngram_counts, ngram_counts
        )


def fit_language_model(
    labelled_df: DataFrame,
    *,
    longest_ngram: int = 4,
    max_rows: int = 20_000,
    max_bytes: int = 8 * 2**20,
) -> LanguageModel:
    """Fit a model by counting words and n-grams per ``lang`` in a sample of the labelled ``text``.

    The sample is hash-based and stratified evenly by language. It has at most ``max_rows`` whole texts, and each stratum
    ends with the text that fills its quota of ``max_bytes``. This also bounds the size of the model, which is broadcast;
    allow about a megabyte per language. Rows with a null ``lang`` or no letters are ignored, and duplicates count once.
    If there are no usable rows, the model has no languages. Other columns are ignored.
    """
    limit_batch_bytes(labelled_df.sparkSession)

    @arrow_udf("array<string>")
    def tokenize_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            (_WORD.findall(text.lower()) for text in iter_strings(texts)),
            pa.list_(pa.string()),
        )

    parallelism = labelled_df.sparkSession.sparkContext.defaultParallelism
    sample_df = _stratified_sample(labelled_df, max_rows, max_bytes).repartition(
        parallelism
    )
    word_counts = (
        sample_df.select("lang", explode(tokenize_udf("text")).alias("word"))
        .groupBy("lang", "word")
        .count()
    )
    # Length 0 denotes the whole word. The lookahead finds all overlapping n-grams in one pass.
    features_df = word_counts.withColumn(
        "length", explode(lit(list(range(longest_ngram + 1))))
    ).withColumn(
        "feature",
        expr(
            """explode(if(length = 0, array(word), regexp_extract_all(
            if(length > 1, concat(' ', word, ' '), word), concat('(?=(.{', length, '})).'), 1)))"""
        ),
    )
    counts = (
        features_df.groupBy("lang", "length", "feature")
        .agg(F.sum("count").alias("count"))
        .toArrow()
        .to_pandas()
    )

    frequency = counts["count"] / counts.groupby(["lang", "length"])["count"].transform(
        "sum"
    )
    counts["gain"] = np.log(10 * frequency / frequency.min())
    counts["number"] = counts.groupby(["length", "feature"], sort=False).ngroup()
    counts_by_lang = dict(list(counts.groupby("lang")))
    word_counts = counts[counts["length"] == 0]
    ngram_counts = counts[counts["length"] > 0]
    return LanguageModel(
        languages=list(counts_by_lang),
        words=dict(zip(word_counts["feature"], word_counts["number"])),
        ngrams=dict(zip(ngram_counts["feature"], ngram_counts["number"])),
        gains=[
            (group["number"].to_numpy(), group["gain"].to_numpy())
            for group in counts_by_lang.values()
        ],
        longest_ngram=longest_ngram,
        familiar_lengths=[
            _select_ngram_length(group) for group in counts_by_lang.values()
        ],
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, *, min_fit: float = 0
) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the whole ``text``, and ``lang_score``, a confidence from 0 to 1.

    The confidence is a softmax over the languages' mean word scores, so it does not grow with text length and is low
    for mixed-language texts and unknown languages. Ties are broken by language name.

    A text is labelled ``und`` with a score of 0 if the top language covers less than ``min_fit`` of its words. A known
    word counts in full, and an OOV word counts as the fraction of its n-grams observed in that language.

    The same applies to texts that are null or have no letters, and to all texts if the model has no languages. Long
    texts are not truncated. Only ``text`` is read and rows are scored independently, so duplicate rows, null ids and
    empty tables need no special handling. Input columns are preserved unless an added column has the same name.
    """
    limit_batch_bytes(docs.sparkSession)
    model_fields_bc = docs.sparkSession.sparkContext.broadcast(vars(model))

    @arrow_udf("lang_pred string, lang_score double")
    def predict_udf(texts: pa.Array) -> pa.Array:
        return LanguageModel(**model_fields_bc.value).predict(texts, min_fit)

    return expand_struct(docs, predict_udf("text"))


def filter_identified(
    docs: DataFrame, model: LanguageModel, *, min_fit: float = 0.5
) -> DataFrame:
    """Keep rows to which :func:`identify_languages` assigns a language at ``min_fit``. Columns are unchanged.

    Texts with no letters are always dropped. If the model has no languages, all other texts are kept.
    """
    if not model.languages:
        return docs.where(col("text").rlike(_LETTER))
    predictions_df = identify_languages(
        stash_columns(docs, "text"), model, min_fit=min_fit
    )
    return restore_columns(predictions_df.where(col("lang_pred") != UNDETERMINED))


def _ngrams(word: str, length: int) -> list[str]:
    padded = f" {word} " if length > 1 else word
    return [padded[start : start + length] for start in range(len(padded) - length + 1)]


def _select_ngram_length(counts: pd.DataFrame) -> int:
    unseen_rate = (counts["count"] == 1).groupby(
        counts["length"]
    ).sum() / counts.groupby("length")["count"].sum()
    return int(max([1, *unseen_rate.index[unseen_rate <= _MAX_UNSEEN_RATE]]))


def _stratified_sample(
    labelled_df: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    """Downsample each language to roughly its quota by text hash, then enforce the row and byte limits."""
    valid_df = labelled_df.where(isnotnull("lang") & col("text").rlike(_LETTER)).select(
        "lang",
        "text",
        octet_length("text").alias("bytes"),
        (xxhash64("text") / 2.0**64).alias("draw"),
    )
    # Cap each text's size when computing the sampling rate, so that one oversized text cannot use up the whole quota.
    text_bytes_cap = max(1, max_bytes // 8)
    totals_df = valid_df.groupBy("lang").agg(
        count("*").alias("all_rows"),
        F.sum(least("bytes", lit(text_bytes_cap))).alias("all_bytes"),
        F.min("draw").alias("first_draw"),
    )
    # The sample cannot contain more languages than rows, which bounds the broadcast size.
    totals_df = stage(totals_df.orderBy(desc("all_rows"), "lang").limit(max_rows))
    num_languages = max(1, totals_df.count())

    # Within a language, "place" runs from 0 at the first text to 1 where the quota is expected to be filled.
    sampling_rate = (
        least(max_rows / col("all_rows"), max_bytes / col("all_bytes")) / num_languages
    )
    scaled_df = valid_df.join(broadcast(totals_df), "lang").withColumn(
        "place", (col("draw") - col("first_draw")) / sampling_rate
    )
    sample_df = (
        scaled_df.where("place < 1").select("place", "lang", "text", "bytes").distinct()
    )
    oversized_last_window = Window.partitionBy("lang").orderBy(
        col("bytes") > text_bytes_cap, "place", "text"
    )
    limited_df = (
        sample_df.orderBy("place", "lang", "text")
        .limit(max_rows)
        .withColumn("used", F.sum("bytes").over(oversized_last_window))
    )
    return limited_df.where(col("used") - col("bytes") < max_bytes / num_languages)
