"""Tests for the match stream's ingest log and micro-batch size limits."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ladderworks.sources.landing import Landing
from ladderworks.sources.warehouse import Warehouse
from ladderworks.streaming.ingest_log import (
    follow_logged_matches,
    ingest_log,
    stream_ingest_log,
)
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    fact,
    make_fetch,
    frame,
    make_match_fetch,
    rows_written,
    stopping_at_write,
    collect_tuples,
)

EFFECT_COLUMNS = [
    "batch_no",
    "loaded_rows",
    "inserted_rows",
    "corrected_rows",
    "confirmed_rows",
]


@pytest.fixture
def landing(spark, tmp_path):
    return Landing(spark, str(tmp_path / "landing"))


@pytest.fixture
def warehouse(spark, data, tmp_path):
    existing_rows = [
        fact(match_id, puuid, kills=1) for match_id in range(50) for puuid in "ab"
    ]
    return Warehouse(
        spark, str(tmp_path / "warehouse"), data(participant_stats=existing_rows)
    )


def test_rows_written_per_batch_match_logged_counts(spark, landing, warehouse):
    warehouse.facts.replace(warehouse.facts.read())
    participants = [
        {"puuid": "a", "kills": 1},
        {"puuid": "b", "kills": 2},
        {"puuid": "c"},
    ]
    stale = make_match_fetch(2, 7, [{"puuid": "b", "kills": 9}])
    row_counts = []
    for record in [
        make_match_fetch(5, 7, participants),
        make_match_fetch(5, 7, participants),
        stale,
        make_fetch(6, None, match_ref="M7"),
    ]:
        landing.deliver("match_fetches", frame(spark, "match_fetches", [record]))
        with rows_written(warehouse.facts) as written_counts:
            follow_logged_matches(landing, warehouse)
        row_counts += written_counts
    log_entries = collect_tuples(ingest_log(warehouse).read(), *EFFECT_COLUMNS)
    assert log_entries == [
        (1, 3, 1, 1, 1),
        (2, 3, 0, 0, 0),
        (3, 1, 0, 0, 0),
        (4, 0, 0, 0, 0),
    ]
    assert row_counts == [3, 0, 0, 0]


@pytest.mark.parametrize("published", [False, True])
@pytest.mark.parametrize("table", ["ingest_log", "participant_stats"])
def test_batch_is_logged_once_with_correct_counts_after_write_failure(
    spark, landing, warehouse, table, published
):
    participants = [{"puuid": "a", "kills": 4}, {"puuid": "c", "kills": 5}]
    landing.deliver(
        "match_fetches",
        frame(spark, "match_fetches", [make_match_fetch(1, 7, participants)]),
    )
    with stopping_at_write(table, published):
        follow_logged_matches(landing, warehouse)
    follow_logged_matches(landing, warehouse)
    assert collect_tuples(ingest_log(warehouse).read(), *EFFECT_COLUMNS) == [
        (1, 2, 1, 1, 0)
    ]
    assert collect_tuples(
        warehouse.read_facts().filter("match_id = 7"), "puuid", "kills"
    ) == [("a", 4), ("b", 1), ("c", 5)]


@pytest.mark.parametrize(
    ("files_that_fit", "batches"), [(2.5, [2, 1]), (0.5, [1, 1, 1])]
)
def test_backlog_is_split_into_batches_by_byte_limit(
    spark, landing, warehouse, files_that_fit, batches
):
    feed_dir = Path(landing.path("match_fetches"))
    feed_dir.mkdir(parents=True)
    for seq in range(3):
        records = make_arrow_table(
            "match_fetches", [make_match_fetch(seq, seq, [{"puuid": "c"}])]
        )
        pq.write_table(records, feed_dir / f"{seq}.parquet")
    byte_limit = int(files_that_fit * (feed_dir / "0.parquet").stat().st_size)
    follow_logged_matches(
        Landing(spark, landing.root, bytes_per_batch=byte_limit), warehouse
    )
    assert collect_tuples(
        ingest_log(warehouse).read(), "batch_no", "inserted_rows"
    ) == list(enumerate(batches, 1))


def test_file_and_byte_limits_are_mutually_exclusive(spark):
    with pytest.raises(ValueError, match="not by both"):
        Landing(spark, "landing", files_per_batch=1, bytes_per_batch=1)


def test_logged_stream_produces_same_facts_as_unlogged_stream(
    spark, sample_dir, warehouse
):
    stream_ingest_log(spark, sample_dir, output_dir=warehouse.root)
    assert_matches_sql(warehouse.read_facts(), "incremental_match_ingest", sample_dir)
