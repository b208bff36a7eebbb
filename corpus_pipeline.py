"""Convert raw documents to training tokens: ``python corpus_pipeline.py <data_dir> <output_dir>``.

Each stage takes ``(spark, docs, data_dir)`` and processes the full output of the previous stage. Its output is written
as Parquet to the shared checkpoint directory and read back by the next stage, so losing an executor only reruns tasks
of the current stage. Each checkpoint is deleted once the next one has been written.

All stages except the last return exactly ``DOCUMENT_COLUMNS`` and ignore extra columns. Empty input gives empty output.
See each stage's operator for how it handles nulls, long texts, ties and duplicate rows.
"""

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from ladderworks.llm import bpe
from ladderworks.llm.decontamination import drop_contaminated
from ladderworks.llm.frames import read_corpus
from ladderworks.llm.language import fit_language_model, filter_identified
from ladderworks.llm.lines import dedup_lines
from ladderworks.llm.queries import token_digest_columns
from ladderworks.llm.simhash import drop_near_duplicates
from ladderworks.session import build_session
from ladderworks.sources.scratch import (
    new_scratch_folder,
    scratch_scope,
    stage_with_metrics,
)

log = logging.getLogger("ladderworks.corpus_pipeline")

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Fit a language identification model on the labelled documents and drop texts that match no known language.

    Null texts and texts with no letters are dropped. A null ``lang`` alone does not exclude a row, and if no document
    is labelled, all texts containing a letter are kept. Duplicate rows are either all kept or all dropped.
    """
    docs = docs.select(DOCUMENT_COLUMNS)
    return filter_identified(docs, fit_language_model(docs))


def remove_shared_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove boilerplate lines and update ``n_chars``. Every row is kept, even if its text is null or becomes empty."""
    deduped_df = dedup_lines(docs.select(DOCUMENT_COLUMNS))
    n_chars = when(col("n_dropped") > 0, length("text")).otherwise(col("n_chars"))
    return deduped_df.withColumn("n_chars", n_chars).select(DOCUMENT_COLUMNS)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest id. Texts with no words form a single cluster."""
    return drop_near_duplicates(
        docs.select(DOCUMENT_COLUMNS), shingle_words=3, max_distance=3
    )


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain an item from ``benchmark`` in ``data_dir``. Null and empty texts never match.

    Line deduplication may already have removed parts of a widely quoted item as boilerplate. The original
    ``documents`` are therefore searched too, and a row is also dropped if it retains any line of a match found there.
    """
    benchmark_df = read_corpus(spark, data_dir, "benchmark")
    original_df = read_corpus(spark, data_dir)
    return drop_contaminated(
        docs.select(DOCUMENT_COLUMNS), benchmark_df, originals=original_df
    )


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return each row's ``token_ids`` (none for null text), token count, and digests of the ids and decoded text."""
    round_trip_df = bpe.encode_and_decode(
        docs.select(DOCUMENT_COLUMNS), bpe.load_ranks()
    )
    return round_trip_df.select(
        "doc_id", "lang", "source", "token_ids", *token_digest_columns()
    )


STAGES = [
    ("language_id", filter_languages),
    ("line_dedup", remove_shared_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``data_dir``, log per-stage drop counts, and return the tokenized result."""
    docs = read_corpus(spark, data_dir)
    previous_checkpoint_dir = None
    input_count = docs.count()
    *filter_stages, (_, final_stage_fn) = STAGES
    for stage_name, stage_fn in filter_stages:
        checkpoint_dir = new_scratch_folder(spark, stage_name)
        with scratch_scope():
            docs, metrics = stage_with_metrics(
                stage_fn(spark, docs, data_dir), checkpoint_dir, kept="count(*)"
            )
        log.info(
            "%s dropped %d of %d documents",
            stage_name,
            input_count - metrics["kept"],
            input_count,
        )
        if previous_checkpoint_dir:
            previous_checkpoint_dir.remove()
        previous_checkpoint_dir = checkpoint_dir
        input_count = metrics["kept"]
    return final_stage_fn(spark, docs, data_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and tokenize a folder's documents."
    )
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="new folder for the tokens")
    arguments = parser.parse_args()
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("ladderworks").setLevel(logging.INFO)
    run(build_session(), arguments.data_dir).write.parquet(arguments.output_dir)
