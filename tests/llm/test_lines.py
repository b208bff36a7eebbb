import random
import re
from collections import defaultdict

import pytest

from ladderworks.llm.lines import dedup_lines, build_keep_bitmaps
from ladderworks.llm.queries import deduplicated_lines
from ladderworks.operators.skew import MIN_HOT_ROWS_CONF
from tests.llm.support import (
    assert_extra_columns_preserved,
    assert_no_python_udfs,
    documents,
    get_physical_plan,
    run_reference_sql,
    with_clashing_columns,
)
from tests.support import assert_same_rows, settings, collect_tuples

FOOTER = "Subscribe to our made-up newsletter today"


def brute_force(
    rows: list[tuple[int, str]], min_length: int, min_documents: int
) -> list[tuple]:
    def normalize(line: str) -> str:
        return re.sub(
            "[A-Z]", lambda match: match[0].lower(), line.strip(" \t\n\v\f\r")
        )

    def should_keep(doc_id: int, line: str) -> bool:
        doc_ids = doc_ids_by_line[normalize(line)]
        return (
            len(normalize(line)) < min_length
            or len(doc_ids) < min_documents
            or doc_id == max(doc_ids)
        )

    doc_ids_by_line, result = defaultdict(set), []
    for doc_id, text in rows:
        for line in text.split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    for doc_id, text in rows:
        lines = text.split("\n")
        retained_lines = [line for line in lines if should_keep(doc_id, line)]
        result.append(
            (
                doc_id,
                "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return sorted(result)


@pytest.mark.parametrize("min_hot_rows", ["4", "10000"])
def test_random_documents_match_brute_force(spark, min_hot_rows):
    rng = random.Random(1)
    frequent_lines = [
        "hot line",
        " HOT Line\r",
        "Éa Bc",
        "éa bc",
        "Éa bC\t",
        "\xa0éa bc",
        "ab",
        "😀😀",
        "",
    ]

    def make_text() -> str:
        line_indices = range(rng.choice([1, 2, 5, 200]))
        return "\n".join(
            rng.choice([rng.choice(frequent_lines), f"rare {rng.randrange(600)}"])
            for _ in line_indices
        )

    rows = [(rng.randrange(-50, 50), make_text()) for _ in range(120)]
    with settings(
        spark, {MIN_HOT_ROWS_CONF: min_hot_rows, "spark.sql.shuffle.partitions": "8"}
    ):
        assert collect_tuples(
            dedup_lines(documents(spark, rows), min_length=3, min_documents=5)
        ) == brute_force(rows, 3, 5)


def test_duplicate_rows_across_partitions_count_as_one_document(
    spark, small_keys_are_hot
):
    rows = [(3, "own line\nshared")] * 200 + [
        (n, f"line {n}\nshared") for n in range(10)
    ]
    deduped_df = dedup_lines(
        documents(spark, rows).repartition(7), min_length=3, min_documents=2
    )
    assert collect_tuples(deduped_df) == brute_force(rows, 3, 2)


def test_thresholds_are_inclusive_and_max_doc_id_retains_all_occurrences(spark):
    rows = [
        (n, f"{'x' * 40}\n{'y' * 39}\n{'z' * 40 if n else ''}\n{'x' * 40}")
        for n in range(5)
    ]
    deduped_df = dedup_lines(documents(spark, rows))
    assert collect_tuples(deduped_df, "doc_id", "n_dropped") == [
        (0, 2),
        (1, 2),
        (2, 2),
        (3, 2),
        (4, 0),
    ]


def test_keep_bitmap_omits_words_with_all_bits_set(spark):
    lines = [
        FOOTER if position in (1, 63, 64 * 5000 + 2) else ""
        for position in range(400_000)
    ]
    docs_df = documents(spark, [(1, "\n".join(lines)), (2, FOOTER)])
    bitmaps_df = build_keep_bitmaps(docs_df, min_documents=2)
    assert bitmaps_df.select("id_key", "keep_bitmap").collect() == [
        (1, [(0, 2**63 - 1 - 2), (4999, ~4)])
    ]
    assert "rangepartitioning" in get_physical_plan(bitmaps_df)
    assert_no_python_udfs(bitmaps_df)
    assert collect_tuples(dedup_lines(docs_df, min_documents=2)) == [
        (1, "\n" * 399_996, 400_000, 3),
        (2, FOOTER, 1, 0),
    ]


def test_handles_edge_case_rows(spark):
    rows = [
        (None, FOOTER),
        (None, f"a\n{FOOTER}"),
        (1, None),
        (2, ""),
        (3, f"{FOOTER}\n"),
        (3, f"{FOOTER}\n"),
    ]
    deduped_df = dedup_lines(
        with_clashing_columns(documents(spark, rows)), min_documents=2
    )
    assert collect_tuples(deduped_df, "doc_id", "text", "n_lines", "n_dropped") == [
        (None, "", 1, 1),
        (None, "a", 2, 1),
        (1, None, 1, 0),
        (2, "", 1, 0),
        *[(3, f"{FOOTER}\n", 2, 0)] * 2,
    ]
    assert_extra_columns_preserved(deduped_df, "n_lines", "n_dropped")
    assert (
        dedup_lines(documents(spark, rows), min_documents=3)
        .filter("n_dropped > 0")
        .collect()
        == []
    )


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(documents(spark, [])).collect() == []


def test_deduplicated_lines_match_reference_sql(spark, sample_dir):
    result_df = deduplicated_lines(spark, sample_dir)
    assert_same_rows(
        result_df, run_reference_sql("deduplicated_lines", sample_dir, "documents")
    )
    assert_no_python_udfs(result_df)
