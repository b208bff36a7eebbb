"""Tests that a load's read, parse and write costs scale with new data rather than table size."""

from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col

from ladderworks.plans.loads.leaderboards import ladder_response_verdicts, load_ladders
from ladderworks.plans.loads.logs import quarantine_summary, refresh_run_log
from ladderworks.plans.loads.matches import load_matches
from ladderworks.plans.players.profiles import player_lookup
from ladderworks.sources.landing import Landing
from ladderworks.sources.scratch import new_scratch_path
from ladderworks.sources.warehouse import Warehouse
from ladderworks.streaming.fetching import follow_new_match_ids
from ladderworks.streaming.loads import follow_matches
from ladderworks.streaming.players import follow_point_changes
from tests.support import (
    make_batch_row,
    fact,
    make_fetch,
    frame,
    ladder_fetch,
    make_match_fetch,
    rows_written,
    settings,
    stopping_at_write,
    get_file_row_counts,
    collect_tuples,
)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


def test_small_batches_write_incrementally_and_clean_up_staged_files(
    spark, data, tmp_path
):
    existing_rows = [
        fact(match_id, puuid, kills=0) for match_id in range(1000) for puuid in "ab"
    ]
    warehouse = Warehouse(
        spark, str(tmp_path / "warehouse"), data(participant_stats=existing_rows)
    )
    landing = Landing(spark, str(tmp_path / "landing"))
    facts = warehouse.facts
    quarantine = warehouse.table("quarantine/match_fetches")
    facts.replace(facts.read())
    scratch_dir = Path(urlparse(new_scratch_path(spark, "any")).path).parent
    staged_before = set(scratch_dir.iterdir())
    row_counts = []

    for seq in range(10):
        participants = [
            {"puuid": "a", "kills": seq + 1},
            {"puuid": f"new{seq}"},
            {"kills": 1},
        ]
        landing.deliver(
            "match_fetches",
            frame(
                spark,
                "match_fetches",
                [make_match_fetch(seq, seq % 4 * 300, participants)],
            ),
        )
        with rows_written(facts) as fact_counts, rows_written(
            quarantine
        ) as rejected_counts:
            follow_matches(landing, warehouse)
        row_counts.append((*fact_counts, *rejected_counts))

    # Some batches write extra rows because they also compact the small folders from earlier batches.
    assert row_counts == [(2, 1)] * 7 + [(12, 1), (2, 8), (2, 1)]
    assert (
        sum(get_file_row_counts(facts).values()) <= 2000 + 2 * 20
        and sum(get_file_row_counts(quarantine).values()) <= 2 * 10
    )
    assert collect_tuples(facts.read().filter("kills > 0"), "match_id", "kills") == [
        (0, 9),
        (300, 10),
        (600, 7),
        (900, 8),
    ]
    assert facts.read().count() == 2010 and set(scratch_dir.iterdir()) <= staged_before


def test_replayed_load_commits_nothing_and_returns_counts_without_extra_actions(
    spark, warehouse
):
    matches = frame(
        spark, "match_fetches", [make_match_fetch(1, 7, [{"puuid": "a"}, {}])] * 2
    )
    ladders = frame(
        spark, "ladder_fetches", [ladder_fetch(1, [{"puuid": "a"}, {}])] * 2
    )
    initial_counts = load_matches(matches, warehouse), load_ladders(ladders, warehouse)
    files_before = set(Path(warehouse.root).rglob("*"))
    with mock.patch.multiple(type(matches), collect=None, count=None, isEmpty=None):
        assert (
            load_matches(matches, warehouse),
            load_ladders(ladders, warehouse),
        ) == initial_counts
    assert set(Path(warehouse.root).rglob("*")) == files_before
    assert (
        initial_counts[0]["participant_rows"],
        initial_counts[1]["rejected_entries"],
    ) == (2, 1)


def test_rerun_parses_only_new_responses_and_writes_only_affected_ladder(
    spark, warehouse
):
    old_fetches = [
        ladder_fetch(2 * n, [{"puuid": "a"}, {"puuid": "b"}], n) for n in range(9)
    ]
    load_ladders(frame(spark, "ladder_fetches", old_fetches), warehouse)

    # Corrupt the already loaded bodies so that reparsing any of them would increment unsound_bodies.
    fetches = [
        *(record | {"body": "{"} for record in old_fetches),
        ladder_fetch(7, [{"puuid": "c"}], 3),
        ladder_fetch(99, []),
    ]
    with rows_written(warehouse.players) as written_counts:
        counts = load_ladders(frame(spark, "ladder_fetches", fetches), warehouse)
    assert counts == {
        "failed_fetches": 0,
        "unsound_bodies": 0,
        "leaderboards": 10,
        "rejected_entries": 0,
    }
    assert written_counts == [1] and warehouse.read_players().count() == 17
    assert collect_tuples(
        warehouse.read_players().filter("ladder_id = 3"), "puuid"
    ) == [("c",)]


def test_changing_leaderboard_size_reloads_processed_responses(spark, warehouse):
    fetches_df = frame(
        spark,
        "ladder_fetches",
        [ladder_fetch(1, [{"puuid": puuid} for puuid in "abc"])],
    )
    for size in (3, 1, 3):
        load_ladders(fetches_df, warehouse, size)
        assert warehouse.read_players().count() == size


def test_response_is_not_marked_processed_until_rejects_are_quarantined(
    spark, warehouse
):
    fetches_df = frame(spark, "ladder_fetches", [ladder_fetch(1, [{"puuid": "a"}, {}])])
    with stopping_at_write("quarantine/ladder_fetches"):
        load_ladders(fetches_df, warehouse)
    load_ladders(fetches_df, warehouse)
    assert collect_tuples(
        warehouse.table("quarantine/ladder_fetches").read(), "reject_reason"
    ) == [("no_puuid",)]


def test_verdicts_quarantine_summary_and_run_log_match_expected_values(
    spark, data, warehouse
):
    entries = [[{}, {"puuid": "a"}, {}], [{}], [], [{"wins": "1"}]]
    ladders = [
        *map(ladder_fetch, range(4), entries),
        make_fetch(4, None, ladder_id=1),
        make_fetch(5, "<html>", ladder_id=1),
    ]
    data_dir = data(
        ladder_fetches=ladders * 2, participant_batches=[make_batch_row(8, None, "a")]
    )
    refresh_run_log(spark, data(ladder_fetches=ladders[:1]), output_dir=warehouse.root)
    run_log_df = refresh_run_log(spark, data_dir, output_dir=warehouse.root)
    assert collect_tuples(
        run_log_df.filter("change <> 0"), "run_no", "stage", "item_count", "change"
    ) == [
        (2, "failed_fetches", 1, 1),
        (2, "rejected_entries", 3, 1),
        (2, "unsound_bodies", 2, 2),
    ]
    assert collect_tuples(
        ladder_response_verdicts(spark, data_dir, output_dir=warehouse.root).drop(
            "ladder_id"
        )
    ) == [
        (0, "usable", 2, 2),
        (1, "all_rejected", None, 1),
        *[
            (seq, verdict, None, 0)
            for seq, verdict in enumerate(
                ["empty", "mistyped", "failed", "unreadable"], 2
            )
        ],
    ]
    assert collect_tuples(
        quarantine_summary(spark, data_dir, output_dir=warehouse.root)
    ) == [
        ("ladder_fetches", "mistyped", 1, 1, 3, 3),
        ("ladder_fetches", "no_puuid", 3, 2, 0, 1),
        ("ladder_fetches", "unreadable", 1, 1, 5, 5),
        ("participant_batches", "null_match_id", 1, 1, 8, 8),
    ]


def test_player_lookup_skips_row_groups_using_bloom_filter(spark, warehouse):
    facts_df = spark.range(100_000).selectExpr(
        "id DIV 10 AS match_id", "sha2(string(id % 99999), 256) AS puuid"
    )
    with settings(spark, {"parquet.block.size": "300000"}):
        warehouse.facts.replace(
            warehouse.facts.read().unionByName(facts_df, allowMissingColumns=True)
        )
    target_puuid = facts_df.first().puuid

    def count_scanned_rows(bloom_filter_enabled: str) -> int:
        with settings(spark, {"parquet.filter.bloom.enabled": bloom_filter_enabled}):
            player_df = warehouse.read_facts().filter(col("puuid") == target_puuid)
            assert len(player_df.collect()) == 2
        scan = player_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    assert count_scanned_rows("true") < 12_000 and count_scanned_rows("false") > 95_000
    assert collect_tuples(
        player_lookup(spark, warehouse.root, puuid=target_puuid), "match_id", "recency"
    ) == [(0, 2), (9999, 1)]


@mock.patch("ladderworks.sources.ranges.MAX_FOLDERS_PER_RANGE", 2)
def test_compaction_limits_folder_count_for_queue_and_event_tables(
    spark, warehouse, tmp_path
):
    landing = Landing(spark, str(tmp_path / "landing"), files_per_batch=1)
    for seq in range(4):
        history = make_fetch(seq, [f"M{seq}"], puuid="a")
        ladder = ladder_fetch(seq, [{"puuid": "a", "leaguePoints": seq}])
        landing.deliver("history_fetches", frame(spark, "history_fetches", [history]))
        landing.deliver("ladder_fetches", frame(spark, "ladder_fetches", [ladder]))
    follow_new_match_ids(landing, warehouse)
    follow_point_changes(landing, warehouse)

    queue = warehouse.table("fetch_queue")
    events = warehouse.table("point_changes")
    assert collect_tuples(queue.read(), "match_ref") == [
        ("M0",),
        ("M1",),
        ("M2",),
        ("M3",),
    ]
    assert collect_tuples(events.read(), "fetch_seq") == [(1,), (2,), (3,)]
    assert [
        (table.version().number, len(table.version().folders))
        for table in (queue, events)
    ] == [(4, 2)] * 2
