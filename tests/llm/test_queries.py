"""Test each report against empty tables and tables containing only nulls."""

from hashlib import sha256

import pytest

from ladderworks.llm import queries
from tests.llm.support import table
from tests.support import collect_tuples

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "embeddings": "vec_id long, embedding array<float>",
    "labels": "doc_id long, quality int",
    "benchmark": "item_id long, text string",
}
EMPTY_SHA256 = sha256().hexdigest()

EXPECTED_ON_NULLS = {
    queries.shard_manifest: [(None, 1, 0, "bytes", 0, slot, None) for slot in (0, 1)],
    queries.simhash_components: [(None, "0" * 16, None)] * 2,
    queries.nearest_embeddings: [],
    queries.token_digests: [(None, 0, EMPTY_SHA256, EMPTY_SHA256)] * 2,
    queries.language_predictions: [(None, False, "und", 0.0)] * 2,
    queries.benchmark_leaks: [(None, False, 0, None, None, None, None, None)] * 2,
    queries.deduplicated_lines: [(None, 1, 0, EMPTY_SHA256)] * 2,
    queries.document_licenses: [(None, None, None, None)] * 2,
    queries.quality_scores: [(None, False, 0.5, 1)] * 2,
    queries.deduplicated_substrings: [(None, 0, 0, EMPTY_SHA256)] * 2,
    queries.benchmark_rankings: [],
}


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory) -> dict[int, str]:
    """Return data directories keyed by the number of all-null rows in each table."""
    dirs_by_row_count = {
        row_count: str(tmp_path_factory.mktemp("nulls")) for row_count in (0, 2)
    }
    for row_count, data_dir in dirs_by_row_count.items():
        for table_name, schema in SCHEMAS.items():
            table(spark, schema, [()] * row_count).write.parquet(
                f"{data_dir}/{table_name}.parquet"
            )
    return dirs_by_row_count


@pytest.mark.parametrize("report", EXPECTED_ON_NULLS)
def test_handles_empty_tables_and_all_null_rows(spark, folders, report):
    assert collect_tuples(report(spark, folders[0])) == []
    assert collect_tuples(report(spark, folders[2])) == EXPECTED_ON_NULLS[report]
