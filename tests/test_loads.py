"""Tests for the load jobs on small, hand-computed cases. Malformed bodies and oversized IDs are synthetic."""

import json
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ladderworks.operators.ladders import seeds
from ladderworks.operators.upsert import collapse_batches, merge
from ladderworks.plans.champions.report import champion_stats
from ladderworks.plans.feeds.archive import landing_compaction, restore_responses
from ladderworks.plans.loads.batches import (
    load_batches,
    participant_change_log,
    participant_upsert,
)
from ladderworks.plans.loads.bootstrap import table_bootstrap
from ladderworks.plans.loads.leaderboards import load_ladders
from ladderworks.plans.loads.matches import (
    full_refresh,
    load_matches,
    load_seeded_matches,
)
from ladderworks.sources.landing import Landing
from ladderworks.sources.warehouse import Warehouse
from tests.support import (
    assert_matches_sql,
    at,
    make_batch_row,
    fact,
    make_fetch,
    folders_read,
    frame,
    ladder_fetch,
    make_match_fetch,
    make_player,
    stopping_at_write,
    collect_tuples,
)

PARTICIPANT = {"puuid": "b"}


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


def load_ladder(warehouse, *records, size=100):
    return load_ladders(
        frame(warehouse.spark, "ladder_fetches", list(records)), warehouse, size
    )


def test_entries_are_ranked_before_filtering(warehouse):
    entries = [
        {"puuid": "z", "leaguePoints": 900, "wins": 5, "rank": "I"},
        {"leaguePoints": 950},
        {"puuid": "a", "leaguePoints": 900, "wins": None},
        {"puuid": "m", "leaguePoints": 1000},
        {"puuid": "q"},
    ]
    load_ladder(warehouse, ladder_fetch(1, entries), size=4)
    players = warehouse.read_players()
    assert collect_tuples(players, "leaderboard_rank", "puuid", "division", "wins") == [
        (1, "m", "N/A", 0),
        (3, "z", "I", 5),
        (4, "a", "N/A", None),
    ]
    assert collect_tuples(seeds(players, 2)) == [("m",), ("z",)]


def test_rejected_entries_and_bodies_are_quarantined_once(warehouse):
    entries = [
        {"puuid": "q", "rank": "r" * 11},
        {"puuid": "q"},
        {"puuid": "q"},
        {"puuid": "x" * 101},
        None,
    ]
    records = [
        ladder_fetch(1, entries),
        make_fetch(2, "{", ladder_id=1),
        make_fetch(3, None, ladder_id=1),
    ]
    for _ in range(2):
        counts = load_ladder(warehouse, *records)
    assert counts == {
        "failed_fetches": 1,
        "unsound_bodies": 1,
        "leaderboards": 1,
        "rejected_entries": 4,
    }
    assert collect_tuples(warehouse.read_players(), "puuid", "leaderboard_rank") == [
        ("q", 2)
    ]
    quarantine = warehouse.table("quarantine/ladder_fetches").read()
    assert collect_tuples(
        quarantine, "fetch_seq", "leaderboard_rank", "reject_reason"
    ) == [
        (1, 1, "division_too_long"),
        (1, 3, "repeated_player"),
        (1, 4, "puuid_too_long"),
        (1, 5, "no_puuid"),
        (2, None, "unreadable"),
    ]


def test_only_newer_valid_response_replaces_leaderboard(warehouse):
    load_ladder(
        warehouse,
        ladder_fetch(5, [{"puuid": "a"}, {"puuid": "b"}]),
        ladder_fetch(6, [{"puuid": "o"}], 2),
    )
    load_ladder(
        warehouse,
        make_fetch(7, None, ladder_id=1),
        ladder_fetch(8, []),
        ladder_fetch(9, [{"wins": 1}]),
    )
    assert warehouse.players.version().number == 1
    load_ladder(warehouse, ladder_fetch(4, [{"puuid": "older"}]))
    assert collect_tuples(warehouse.read_players(), "puuid", "last_updated") == [
        ("a", at(5)),
        ("b", at(5)),
        ("o", at(6)),
    ]
    load_ladder(warehouse, ladder_fetch(10, [{"puuid": "c"}]))
    assert collect_tuples(warehouse.read_players(), "puuid", "last_updated") == [
        ("c", at(10)),
        ("o", at(6)),
    ]


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_seeded_load_uses_latest_match_histories(
    spark, data, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(
        "ladderworks.operators.histories._BROADCAST_BYTES", broadcast_bytes
    )
    data_dir = data(
        players=[make_player(1, puuid, rank) for rank, puuid in enumerate("mzaq", 1)]
    )
    warehouse = Warehouse(spark, str(tmp_path), data_dir)
    responses = [
        ("m", ["M9"]),
        ("m", ["M3", "M2", "M1"]),
        ("z", ["M4", "M3"]),
        ("z", None),
        ("a", None),
        ("q", ["M9"]),
    ]
    histories = frame(
        spark,
        "history_fetches",
        [
            make_fetch(seq, body, puuid=puuid)
            for seq, (puuid, body) in enumerate(responses)
        ],
    )
    records = [
        make_match_fetch(match_id, match_id, [{"puuid": "x"}, {}])
        for match_id in (1, 2, 3, 9)
    ]
    records.append(make_fetch(4, None, match_ref="M4"))

    counts = load_seeded_matches(
        histories, frame(spark, "match_fetches", records), warehouse, 3, 2
    )

    assert collect_tuples(warehouse.read_facts(), "match_id", "puuid", "lp") == [
        (2, "x", None),
        (3, "x", None),
    ]
    assert counts == {
        "seeds": 3,
        "match_refs": 3,
        "failed_fetches": 1,
        "unsound_bodies": 0,
        "documents": 2,
        "participant_rows": 4,
        "rejected_rows": 2,
        "loaded_rows": 2,
    }
    [payload, _] = collect_tuples(
        warehouse.table("quarantine/match_fetches").read(), "payload"
    )
    assert json.loads(payload[0])["match_id"] == 2


def test_redelivered_match_response_does_not_overwrite_correction(spark, warehouse):
    original = make_match_fetch(1, 7, [{"puuid": "a", "kills": 1, "win": True}])
    correction = make_match_fetch(2, 7, [{"puuid": "a", "kills": 2, "win": False}])
    for record in (original, correction, original):
        load_matches(frame(spark, "match_fetches", [record]), warehouse)
    assert collect_tuples(warehouse.read_facts(), "win", "kills") == [(True, 2)]


def test_earliest_response_sets_champion_when_loaded_out_of_order(
    spark, data, tmp_path
):
    warehouse = Warehouse(
        spark,
        str(tmp_path),
        data(participant_stats=[fact(7, "imported", champion_name="Old")]),
    )
    for seq in (3, 1, 2):
        participants = [
            {"puuid": puuid, "championName": f"C{seq}", "kills": seq}
            for puuid in ("imported", "new")
        ]
        load_matches(
            frame(spark, "match_fetches", [make_match_fetch(seq, 7, participants)]),
            warehouse,
        )
    expected = [("imported", "Old", 3), ("new", "C1", 3)]
    assert (
        collect_tuples(warehouse.read_facts(), "puuid", "champion_name", "kills")
        == expected
    )


def test_incremental_load_reads_only_affected_key_range(
    spark, data, tmp_path, small_ranges
):
    existing_rows = {
        "participant_stats": [fact(n, "a") for n in range(99)],
        "players": [make_player(n, "a", 1) for n in range(99)],
    }
    warehouse = Warehouse(spark, str(tmp_path), data(**existing_rows))
    loaders = {
        warehouse.facts: lambda: load_matches(
            frame(spark, "match_fetches", [make_match_fetch(1, 42, [PARTICIPANT])]),
            warehouse,
        ),
        warehouse.players: lambda: load_ladder(
            warehouse, ladder_fetch(1, [{"puuid": "a"}, PARTICIPANT], 42)
        ),
    }
    for table, load in loaders.items():
        table.replace(table.read())
        ranges = table.version().folders
        with folders_read(table) as scanned_folders:
            load()
        assert (
            len(ranges) == 12
            and [ranges[folder] for folder in scanned_folders] == [40]
            and table.read().count() == 100
        )


def test_upsert_updates_only_counters_including_null_values(spark, data):
    existing_row = fact(
        1, "a", champion_name="A", win=True, kills=1, deaths=2, assists=3, lp=40
    )
    first = {
        "summoner_name": "New",
        "champion_name": "B",
        "win": False,
        "kills": 5,
        "deaths": 5,
        "assists": 5,
    }
    second = {
        "summoner_name": "Newer",
        "champion_name": "C",
        "win": False,
        "kills": 9,
        "assists": 7,
    }
    rows = [
        make_batch_row(seq, 1, puuid, **values)
        for seq, (puuid, values) in enumerate(zip("aabb", [first, second] * 2))
    ]
    rows.append(make_batch_row(9, 1, "a", champion_name="c" * 51, kills=99))
    assert collect_tuples(
        participant_upsert(
            spark, data(participant_stats=[existing_row], participant_batches=rows)
        )
    ) == [
        (1, "a", None, "A", True, 9, None, 7, 40, None),
        (1, "b", "New", "B", False, 9, None, 7, None, None),
    ]


NULL_SEQ_COLUMNS = ["bigint(NULL) AS fetch_seq", "bigint(NULL) AS first_seq"]
small_number = st.none() | st.integers(0, 2)
writes = st.lists(
    st.tuples(
        small_number,
        st.sampled_from(["a", "A", None]),
        st.none() | st.booleans(),
        small_number,
    )
)


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(batches=st.lists(writes, min_size=1, max_size=3))
def test_batch_merge_matches_row_by_row_upsert(spark, batches):
    expected, seq = {}, 0
    target_df = frame(spark, "participant_stats", []).selectExpr("*", *NULL_SEQ_COLUMNS)
    for batch in batches:
        rows = []
        for match_id, puuid, win, kills in batch:
            seq += 1
            rows.append(make_batch_row(seq, match_id, puuid, win=win, kills=kills))
            if match_id is not None and puuid is not None:
                expected[match_id, puuid] = (
                    expected.get((match_id, puuid), (win,))[0],
                    kills,
                )
        target_df = merge(
            target_df,
            collapse_batches(frame(spark, "participant_batches", rows[::-1] + rows)),
        )
    assert collect_tuples(target_df, "match_id", "puuid", "win", "kills") == [
        (*key, *expected[key]) for key in sorted(expected)
    ]


def test_batch_without_valid_rows_leaves_table_unchanged(spark, warehouse):
    for rows in ([make_batch_row(1, 1, "a")], [], [make_batch_row(2, None, "a")]):
        load_batches(frame(spark, "participant_batches", rows), warehouse)
    assert warehouse.facts.version().number == 1


@pytest.mark.parametrize("table", ["players", "participant_stats"])
def test_interrupted_refresh_completes_on_rerun(spark, awkward_dir, tmp_path, table):
    with stopping_at_write(table):
        full_refresh(spark, awkward_dir, output_dir=str(tmp_path))
    assert_matches_sql(
        full_refresh(spark, awkward_dir, output_dir=str(tmp_path)),
        "full_refresh",
        awkward_dir,
    )
    assert_matches_sql(
        Warehouse(spark, str(tmp_path)).read_players(),
        "leaderboard_refresh",
        awkward_dir,
    )


@pytest.mark.parametrize(
    "job",
    [full_refresh, participant_upsert, participant_change_log, landing_compaction],
)
def test_job_is_idempotent(spark, awkward_dir, tmp_path, job):
    job(spark, awkward_dir, output_dir=str(tmp_path))
    assert_matches_sql(
        job(spark, awkward_dir, output_dir=str(tmp_path)), job.__name__, awkward_dir
    )


def test_reports_include_rows_loaded_into_data_dir(spark, data):
    existing_row = fact(1, "a", champion_name="Bo")
    incoming_row = make_batch_row(1, 2, "a", champion_name="Bo")
    data_dir = data(
        participant_stats=[existing_row], participant_batches=[incoming_row]
    )
    participant_upsert(spark, data_dir, output_dir=data_dir)
    assert collect_tuples(champion_stats(spark, data_dir), "play_count") == [(2,)]


def test_archive_deduplicates_bodies_and_partitions_by_fetch_date(
    spark, data, tmp_path
):
    records = [
        make_fetch(seq, body, match_ref="M")
        for seq, body in ((1, "{}"), (2000, "{ }"), (3000, "{}"))
    ]
    landing_compaction(spark, data(match_fetches=records), output_dir=str(tmp_path))
    archive = Warehouse(spark, str(tmp_path)).table("match_archive")
    assert collect_tuples(archive.read(), "version_no", "body", "last_seq") == [
        (1, "{}", 3000),
        (2, "{ }", 2000),
    ]
    partitions = sorted(
        path.name for path in Path(archive.locations()[0]).iterdir() if path.is_dir()
    )
    assert partitions == ["fetch_date=2025-03-01", "fetch_date=2025-03-02"]


def test_archive_replay_produces_same_facts_as_feed(spark, awkward_dir, warehouse):
    landing_compaction(spark, awkward_dir, output_dir=warehouse.root)
    load_matches(restore_responses(warehouse.table("match_archive").read()), warehouse)
    assert_matches_sql(warehouse.read_facts(), "participant_table_rebuild", awkward_dir)


def test_initial_refresh_requires_only_landed_json(spark, tmp_path):
    landing = Landing(spark, str(tmp_path), "json")
    feeds = {
        "ladder_fetches": [ladder_fetch(1, [{"puuid": "a"}])],
        "history_fetches": [make_fetch(1, ["M7"], puuid="a")],
        "match_fetches": [
            make_match_fetch(1, 7, [{"puuid": "a", "championName": "Bo", "win": True}])
        ],
    }
    for feed, records in feeds.items():
        landing.deliver(feed, frame(spark, feed, records))
    full_refresh(spark, landing.root, output_dir=landing.root)
    assert collect_tuples(champion_stats(spark, landing.root)) == [("Bo", 1, 1, 100)]


@pytest.mark.parametrize(
    "rows", [[fact(1, "a"), fact(1, "a", kills=1)], [fact(None, "a")]]
)
def test_bootstrap_rejects_duplicate_or_null_primary_key(spark, data, rows):
    with pytest.raises(ValueError, match="primary key"):
        table_bootstrap(spark, data(participant_stats=rows))


def test_bootstrap_rerun_reuses_existing_database(spark, data):
    data_dir = data(participant_stats=[fact(1, "a")])
    first_result = collect_tuples(table_bootstrap(spark, data_dir))
    databases = spark.catalog.listDatabases()
    assert (
        collect_tuples(table_bootstrap(spark, data_dir)) == first_result
        and spark.catalog.listDatabases() == databases
    )
