"""Deduplicate lines that occur in many documents, using only built-in Spark expressions.

Duplicate detection shuffles no text. Lines are reduced to 128-bit hashes, which are range-partitioned and sorted by
document and position, so that the document that keeps a line comes first. The results are joined back as one
compressed bitmap per document that has lines to drop.
"""

import string

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    btrim,
    col,
    count_distinct,
    count_if,
    desc,
    expr,
    first,
    greatest,
    isnull,
    lag,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    posexplode,
    shiftright,
    size,
    spark_partition_id,
    split,
    translate,
    when,
)

from ladderworks.llm.frames import (
    ROW_KEY,
    once,
    stashed_column,
    restore_columns,
    row_key,
    stash_columns,
    text_or_empty,
)
from ladderworks.operators.bloom import sparse_left_join
from ladderworks.operators.skew import find_hot_keys
from ladderworks.sources.scratch import stage

_HASH_COLUMNS = ["high", "low"]
_WHITE_SPACE = " \t\n\v\f\r"


def dedup_lines(
    docs: DataFrame, *, min_length: int = 40, min_documents: int = 5
) -> DataFrame:
    """Remove cross-document duplicate lines from ``text``, and add ``n_lines`` (the original count) and ``n_dropped``.

    Lines are split on ``\\n`` and compared after trimming ASCII whitespace and lowercasing A-Z. A line of at least
    ``min_length`` code points that occurs in at least ``min_documents`` documents is kept only in the document with
    the largest ``doc_id``, which retains all of its occurrences.

    A null or empty text counts as one empty line and is unchanged. A text whose lines are all dropped becomes empty.
    Runtime is linear in text length. Rows with the same id count as one document and are all returned; null ids are
    treated as a single id that sorts lowest. Empty input gives empty output. Other columns are preserved unless an
    added column has the same name.
    """
    return apply_keep_bitmaps(
        docs,
        stage(
            build_keep_bitmaps(docs, min_length=min_length, min_documents=min_documents)
        ),
    )


def build_keep_bitmaps(
    docs: DataFrame, *, min_length: int = 40, min_documents: int = 5
) -> DataFrame:
    """Return the row key and ``keep_bitmap`` of each text from which :func:`dedup_lines` drops a line.

    A bitmap has one bit per line, least significant first, set to 1 if the line is kept. It is run-length encoded as
    an array of structs: ``skip`` counts all-ones 64-bit words, and ``bits`` is the word that follows them. Trailing
    words are implicitly all ones.
    """
    duplicate_lines = _find_duplicate_lines(
        stage(_hash_lines(docs, min_length)), min_documents
    )
    bitmap_words = duplicate_lines.groupBy(
        *ROW_KEY, shiftright("position", 6).alias("word")
    ).agg(expr("~bit_or(shiftleft(1L, position % 64)) AS bits"))
    sorted_words = bitmap_words.groupBy(*ROW_KEY).agg(
        expr("sort_array(collect_list(struct(word, bits))) AS words")
    )
    run_sql = "struct(each.word - coalesce(get(words, i - 1).word + 1, 0) AS skip, each.bits AS bits)"
    return sorted_words.selectExpr(
        *ROW_KEY, f"transform(words, (each, i) -> {run_sql}) AS keep_bitmap"
    )


def apply_keep_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Apply the staged output of :func:`build_keep_bitmaps` to produce the result of :func:`dedup_lines`.

    Texts without a bitmap are passed through in place.
    """
    decoded_words = expr(
        "flatten(transform(keep_bitmap, run -> array_append(array_repeat(-1L, run.skip), run.bits)))"
    )
    kept_lines = expr(
        "filter(lines, (line, i) -> bit_get(coalesce(get(words, shiftright(i, 6)), -1L), i % 64) = 1)"
    )
    joined = (
        sparse_left_join(stash_columns(docs, *row_key()), bitmaps, ROW_KEY)
        .withColumn("words", once(decoded_words))
        .withColumn("text", stashed_column(docs, "text"))
        .withColumn("lines", split(text_or_empty(), "\n"))
        .withColumn("kept", kept_lines)
    )
    deduplicated = joined.withColumns(
        {
            "text": when(isnull("words"), col("text")).otherwise(
                array_join("kept", "\n")
            ),
            "n_lines": size("lines").cast("long"),
            "n_dropped": (size("lines") - size("kept")).cast("long"),
        }
    )
    return restore_columns(deduplicated, "text", "n_lines", "n_dropped")


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    lines = docs.select(*row_key(), "text").select(
        *ROW_KEY, posexplode(split("text", "\n"))
    )
    stripped = lines.select(
        *ROW_KEY,
        col("pos").alias("position"),
        btrim("col", lit(_WHITE_SPACE)).alias("line"),
    )
    # ASCII fast path: lower() gives the same result as translate() and is much faster.
    key = when(length("line") == octet_length("line"), lower("line")).otherwise(
        translate("line", string.ascii_uppercase, string.ascii_lowercase)
    )
    keyed = stripped.filter(length("line") >= min_length).select(
        *ROW_KEY, "position", key.alias("key")
    )
    hashed = keyed.selectExpr(
        "xxhash64(0, key) AS high", "xxhash64(1, key) AS low", *ROW_KEY, "position"
    )
    # Duplicate rows differ only in their input partition, so record it to spread their lines across salt buckets.
    return hashed.withColumn("origin", spark_partition_id())


def _find_duplicate_lines(occurrences: DataFrame, min_documents: int) -> DataFrame:
    """For each hash in at least ``min_documents`` documents, return its occurrences outside the highest-id document."""
    hot_keys = find_hot_keys(occurrences, _HASH_COLUMNS, occurrences.count())
    n_salts = int(occurrences.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    is_hot = hot_keys.contain(_HASH_COLUMNS) if hot_keys else lit(False)
    salt = when(is_hot, pmod(F.hash(*ROW_KEY, "origin"), lit(n_salts))).otherwise(0)
    salted = occurrences.withColumn("slice", salt).drop("origin")

    ordered_window = Window.partitionBy(*_HASH_COLUMNS, "slice").orderBy(
        desc("id_key"), "position"
    )
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    with_stats = (
        salted.repartitionByRange(*_HASH_COLUMNS, "slice")
        .withColumn("first_id", first("id_key").over(running_window))
        .withColumn(
            "opens_document",
            ~lag("id_key").over(ordered_window).eqNullSafe(col("id_key")),
        )
        .withColumn("documents", count_if("opens_document").over(full_window))
    )
    if hot_keys:
        # Hashes too frequent for one task were salted, so they need statistics across all salt buckets. There are at
        # most two such hashes per shuffle partition.
        totals = occurrences.filter(is_hot).groupBy(*_HASH_COLUMNS)
        totals = totals.agg(
            F.max("id_key").alias("overall_first"),
            count_distinct("id_key").alias("overall_count"),
        )
        with_stats = with_stats.join(
            broadcast(totals), _HASH_COLUMNS, "left"
        ).withColumns(
            {
                "first_id": greatest("first_id", "overall_first"),
                "documents": greatest("documents", "overall_count"),
            }
        )
    return with_stats.filter(
        (col("documents") >= min_documents) & (col("id_key") != col("first_id"))
    )
