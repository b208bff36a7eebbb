"""Tests for bitmap filtering and exactly-once loading of responses."""

import random
from pathlib import Path

import pytest

from ladderworks.operators.bitmaps import BYTES_PER_WORD, build_bitmaps
from ladderworks.operators.bloom import MAX_FILTER_BYTES_CONF
from ladderworks.plans.loads.backfill import (
    load_new_matches,
    match_backfill,
    get_receipts_table,
)
from ladderworks.sources.warehouse import Warehouse
from tests.support import (
    assert_matches_sql,
    make_fetch,
    frame,
    make_match_fetch,
    make_player,
    settings,
    stopping_at_write,
    collect_tuples,
)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.mark.parametrize(("at_most", "sizes"), [(16, [5, 5, 2]), (2, [6, 6])])
def test_bitmaps_respect_limits_and_select_each_matching_row_once(
    spark, at_most, sizes
):
    values = [*range(-300, 300), -(2**63), 2**63 - 1]
    keys = [*random.Random(1).sample(values[:-2], 40), *values[-2:]]
    df = spark.createDataFrame(
        [(value,) for value in [*values, keys[0], None]], "seq long"
    )
    with settings(spark, {MAX_FILTER_BYTES_CONF: str(5 * BYTES_PER_WORD)}):
        bitmaps = build_bitmaps(
            spark.createDataFrame(
                [(value,) for value in [*keys, *keys, None]], "seq long"
            ),
            at_most,
        )
        assert [
            seq for bitmap in bitmaps for (seq,) in collect_tuples(bitmap.select(df))
        ] == sorted([*keys, keys[0]])
    assert (
        [bitmap.words.count() for bitmap in bitmaps]
        == [bitmap.size for bitmap in bitmaps]
        == sizes
    )
    assert build_bitmaps(df.filter("seq IS NULL")) == []


def test_ten_million_keys_fit_one_broadcast_and_filter_without_shuffle(spark):
    (bitmap,) = build_bitmaps(spark.range(0, 30_000_000, 3))
    selected_df = bitmap.select(spark.range(40_000_000))
    assert collect_tuples(
        selected_df.selectExpr("count(*) AS rows", "max(id % 3) AS rest")
    ) == [(10_000_000, 0)]
    assert (
        "hashpartitioning"
        not in selected_df._jdf.queryExecution().executedPlan().toString()
    )


def test_backfill_returns_expected_receipts(spark, data):
    matches = [
        make_match_fetch(1, 7, [{"puuid": "a"}, {}]),
        make_match_fetch(2, 8, []),
        make_fetch(3, None, match_ref="M7"),
        make_fetch(4, "{", match_ref=None),
    ]
    data_dir = data(
        players=[make_player(1, "a", 1)],
        history_fetches=[make_fetch(1, ["M7"], puuid="a")],
        match_fetches=matches * 2,
    )
    assert collect_tuples(match_backfill(spark, data_dir)) == [
        (1, "M7", "sound", 2, 1, "seeded"),
        (2, "M8", "sound", 0, 0, "backfill"),
        (3, "M7", "failed", 0, 0, "seeded"),
        (4, None, "unreadable", 0, 0, "backfill"),
    ]


def test_rerun_parses_only_new_bodies_including_late_arrivals(spark, warehouse):
    initial_records = [
        make_match_fetch(seq, 7, [{"puuid": "a", "kills": seq}]) for seq in (1, 5)
    ]
    load_new_matches(frame(spark, "match_fetches", initial_records), warehouse, "first")

    # Corrupt the already loaded bodies so that any reparsing would show up in the unsound_bodies count.
    late_record = make_match_fetch(
        3, 7, [{"puuid": "a", "kills": 3}, {"puuid": "b", "kills": 3}]
    )
    fetches_df = frame(
        spark,
        "match_fetches",
        [*(record | {"body": "{"} for record in initial_records), late_record],
    )
    counts = load_new_matches(fetches_df, warehouse, "second")
    assert (counts["documents"], counts["unsound_bodies"]) == (1, 0)
    assert collect_tuples(warehouse.read_facts(), "puuid", "kills") == [
        ("a", 5),
        ("b", 3),
    ]

    files_before = set(Path(warehouse.root).rglob("*"))
    assert set(load_new_matches(fetches_df, warehouse, "third").values()) == {0}
    assert set(Path(warehouse.root).rglob("*")) == files_before


@pytest.mark.parametrize(
    ("table", "published", "left"),
    [
        ("participant_stats", False, 2),
        ("match_receipts", False, 2),
        ("match_receipts", True, 1),
    ],
)
def test_interrupted_load_resumes_after_last_committed_batch(
    spark, warehouse, table, published, left
):
    fetches_df = frame(
        spark,
        "match_fetches",
        [make_match_fetch(seq, seq, [{"puuid": "a"}, {}]) for seq in (1, 100)],
    )
    with settings(spark, {MAX_FILTER_BYTES_CONF: str(BYTES_PER_WORD)}):
        with stopping_at_write(table, published):
            load_new_matches(fetches_df, warehouse, "stopped")
        assert load_new_matches(fetches_df, warehouse, "resumed")["documents"] == left
    assert collect_tuples(warehouse.read_facts(), "match_id") == [(1,), (100,)]
    for output_table in (
        get_receipts_table(warehouse),
        warehouse.table("quarantine/match_fetches"),
    ):
        assert collect_tuples(output_table.read(), "fetch_seq") == [(1,), (100,)]


def test_loading_seeded_matches_first_yields_same_facts_as_in_order_load(
    spark, sample_dir, warehouse
):
    match_backfill(spark, sample_dir, output_dir=warehouse.root)
    assert_matches_sql(warehouse.read_facts(), "incremental_match_ingest", sample_dir)
