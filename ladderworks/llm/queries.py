"""Report queries that run each operator on a data directory and summarize its output as metrics and digests.

The reports are small enough to store for every run, and show whether two runs produced the same output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    expr,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    xxhash64,
)

from ladderworks.llm import bpe
from ladderworks.llm.chat import CHATML, ChatTemplate, format_chats
from ladderworks.llm.decontamination import find_leaks
from ladderworks.llm.frames import once, read_corpus, text_or_empty
from ladderworks.llm.language import fit_language_model, identify_languages
from ladderworks.llm.lexical import rank_documents
from ladderworks.llm.licenses import primary_license, scan_licenses
from ladderworks.llm.lines import dedup_lines
from ladderworks.llm.quality import fit_quality_model, score_quality
from ladderworks.llm.runs import collapse_runs
from ladderworks.llm.search import quantize, top_k
from ladderworks.llm.sharding import pack_shards
from ladderworks.llm.simhash import near_duplicate_groups
from ladderworks.llm.substrings import dedup_substrings
from ladderworks.llm.words import normalize_whitespace
from ladderworks.sources.scratch import stage


def shard_manifest(
    spark: SparkSession, data_dir: str, *, shards: int = 16
) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by bytes and co-locating identical texts.

    ``law`` names the balancing metric. ``grown_shard`` is null because adding a shard would require repacking.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    text = text_or_empty()
    metadata_cols = {
        "size": octet_length(text) + 1,
        "text_crc32": crc32(text),
        "text_hash": xxhash64(text),
    }
    doc_metadata = stage(
        docs.withColumns(metadata_cols).select("doc_id", *metadata_cols)
    )
    return pack_shards(
        doc_metadata, shards=shards, size=col("size"), group=col("text_hash")
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the smallest id in its near-duplicate cluster."""
    groups = near_duplicate_groups(_read_texts(spark, data_dir))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def nearest_embeddings(
    spark: SparkSession, data_dir: str, *, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Return the top ``k`` neighbours by inner product for each embedding whose id is divisible by ``query_every``."""
    vectors = read_corpus(spark, data_dir, "embeddings").select(
        "vec_id", quantize(col("embedding")).alias("vector")
    )
    return top_k(vectors.filter(col("vec_id") % query_every == 0), vectors, k)


def chat_digests(turns: DataFrame, template: ChatTemplate = CHATML) -> DataFrame:
    """Format conversations, then hash the turns and the training target text recovered from the result."""
    parsed = format_chats(turns, template).select(
        "*",
        once(template.parsed(col("text"))).alias("turns"),
        template.learned_text(col("segments")).alias("learned"),
    )
    transcript = expr(
        r"array_join(transform(turns, each -> concat(each.role, '\n', each.text, '\n')), '')"
    )
    return parsed.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(transcript, 256).alias("turns_sha256"),
        length("learned").cast("long").alias("loss_chars"),
        sha2("learned", 256).alias("loss_sha256"),
        length("text").cast("long").alias("formatted_chars"),
        "valid",
        "first_fault",
    )


def token_digests(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    ranks = bpe.load_ranks(folder=tokenizer_dir)
    return bpe.encode_and_decode(_read_texts(spark, data_dir), ranks).select(
        "doc_id", *token_digest_columns()
    )


def token_digest_columns() -> list[Column]:
    """Return the ``n_tokens``, ``ids_sha256`` and ``decoded_sha256`` columns for an encode/decode round trip."""
    return [
        size("token_ids").cast("long").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. ``held_out`` flags the quarter of documents excluded from training."""
    docs = read_corpus(spark, data_dir)
    fold = _fold_id(4)
    model = fit_language_model(docs.filter(fold != 2))
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id",
        fold.eqNullSafe(2).alias("held_out"),
        "lang_pred",
        col("lang_score").alias("score"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of leaked benchmark items and span of the closest match.

    ``all_leaks`` is a JSON array of every leaked item's ``edits``, ``item_id``, ``start`` and ``end``, closest match
    first, or null if there are no leaks.
    """
    docs_with_leaks = find_leaks(
        _read_texts(spark, data_dir), read_corpus(spark, data_dir, "benchmark")
    )
    return docs_with_leaks.selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "size(leaks) AS n_items",
        "get(leaks, 0).item_id AS item_id",
        "get(leaks, 0).edits AS edits",
        "get(leaks, 0).start AS span_start",
        "get(leaks, 0).end AS span_end",
        "if(size(leaks) > 0, to_json(leaks, map('ignoreNullFields', 'false')), NULL) AS all_leaks",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's line count, number of boilerplate lines dropped and a digest of the remaining text."""
    kept_sha256 = sha2(text_or_empty(), 256).alias("kept_sha256")
    return dedup_lines(_read_texts(spark, data_dir)).select(
        "doc_id", "n_lines", "n_dropped", kept_sha256
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's primary license, its Dice coefficient and all detected licenses (null if none)."""
    scanned = scan_licenses(_read_texts(spark, data_dir)).withColumn(
        "main", primary_license(col("licenses"))
    )
    all_licenses_sql = "nullif(array_join(sort_array(array_distinct(licenses.license)), ','), '') AS all_licenses"
    return scanned.selectExpr("doc_id", "main.license", "main.dice", all_licenses_sql)


def quality_scores(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.3
) -> DataFrame:
    """Predict each document's quality score and label. ``held_out`` flags the fifth excluded from training."""
    docs = _read_texts(spark, data_dir)
    fold = _fold_id(5)
    model = fit_quality_model(
        docs, read_corpus(spark, data_dir, "labels").filter(fold != 0)
    )
    return score_quality(docs, model).select(
        "doc_id",
        fold.eqNullSafe(0).alias("held_out"),
        col("quality_score").alias("score"),
        (col("quality_score") >= threshold).cast("int").alias("predicted"),
    )


def deduplicated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count, number of words removed as duplicate passages and a digest of the rest."""
    kept_sha256 = sha2(normalize_whitespace(col("text")), 256).alias("kept_sha256")
    return dedup_substrings(_read_texts(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", kept_sha256
    )


def periodic_run_digests(docs: DataFrame) -> DataFrame:
    """Return each document's periodic run count and longest run, with digests of all runs and the collapsed text.

    Ties for the longest run are broken by earliest start, then shortest period.
    """
    longest_sql = "array_min(transform(runs, run -> struct(-run.length AS brevity, run))).run AS longest"
    runs_csv_sql = r"array_join(transform(runs, run -> concat(run.start, ',', run.length, ',', run.period, '\n')), '')"
    collapsed = collapse_runs(docs.select("doc_id", "text")).withColumn(
        "text", normalize_whitespace(col("text"))
    )
    return collapsed.selectExpr("*", longest_sql).selectExpr(
        "doc_id",
        "bigint(size(runs)) AS n_runs",
        *[
            f"bigint(longest.{name}) AS {name}"
            for name in ("start", "length", "period")
        ],
        "1000L * longest.length DIV longest.period AS exponent_milli",
        f"sha2({runs_csv_sql}, 256) AS runs_sha256",
        "sha2(text, 256) AS collapsed_sha256",
    )


def benchmark_rankings(spark: SparkSession, data_dir: str, *, k: int = 10) -> DataFrame:
    """Return the top ``k`` documents by BM25 for each benchmark item, which also surfaces paraphrased leaks."""
    return rank_documents(
        _read_texts(spark, data_dir), read_corpus(spark, data_dir, "benchmark"), k=k
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus(spark, data_dir).select("doc_id", "text")


def _fold_id(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds
