"""Tests for player data erasure. All IDs, names and malformed bodies are synthetic."""

import json
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest

from ladderworks.operators.redaction import (
    ErasedPlayers,
    fingerprint_players,
    extract_listed_players,
    redacted,
)
from ladderworks.plans.loads import erasure
from ladderworks.plans.loads.erasure import (
    IncompleteErasureError,
    erase_players,
    player_erasure,
)
from ladderworks.plans.loads.matches import full_refresh
from ladderworks.schemas import SCHEMAS
from ladderworks.sources.inputs import read_table
from ladderworks.sources.landing import Landing
from ladderworks.sources.warehouse import Warehouse
from tests.support import (
    simulate_new_application,
    make_batch_row,
    fact,
    make_fetch,
    frame,
    ladder_fetch,
    make_match_fetch,
    make_player,
    stopping_at_write,
    collect_tuples,
    write_tables,
)

ERASED_PLAYER = {
    "puuid": "closed-id",
    "summonerId": "closed-account",
    "summonerName": "closed-name",
}
EXPECTED_REPORT = [
    ("history_fetches", 2, 0, 2, 1),
    ("ladder_fetches", 0, 2, 2, 2),
    ("match_fetches", 0, 2, 3, 1),
    ("participant_batches", 2, 0, 1, 0),
    ("participant_stats", 1, 0, 2, 2),
    ("players", 1, 0, 1, 1),
    ("summoner_fetches", 1, 0, 1, 0),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    entries = [
        ERASED_PLAYER | {"leaguePoints": 9},
        {"puuid": "open-id", "leaguePoints": 5},
        {"puuid": "Closed-Id"},
    ]
    statuses = [
        ("closed-id", 200),
        ("closed-id", 404),
        ("open-id", 404),
        ("open-id", 200),
    ]
    return write_tables(
        tmp_path_factory.mktemp("erasure"),
        players=[make_player(1, "closed-id", 1), make_player(1, "open-id", 2)],
        participant_stats=[
            fact(1, puuid) for puuid in ("closed-id", "open-id", "Closed-Id")
        ],
        participant_batches=[make_batch_row(1, 2, "closed-id")] * 2
        + [make_batch_row(2, 2, None)],
        ladder_fetches=[ladder_fetch(1, entries)] * 2,
        history_fetches=[
            make_fetch(seq, ["M7"], puuid=puuid, http_status=status)
            for seq, (puuid, status) in enumerate(statuses)
        ],
        match_fetches=[
            make_match_fetch(1, 7, [ERASED_PLAYER, {"puuid": "open-id"}]),
            make_fetch(
                2,
                '{"info": {"participants": [{"puuid": "closed-id", "ki',
                match_ref="M8",
            ),
            make_fetch(3, None, match_ref="M9"),
        ],
        summoner_fetches=[
            make_fetch(1, {"puuid": "closed-id"}, summoner_id="closed-account"),
            make_fetch(2, None, summoner_id="open-account"),
        ],
    )


def ids(spark, *puuids):
    return frame(
        spark, "participant_stats", [fact(1, puuid) for puuid in puuids]
    ).select("puuid")


def read_all_parquet_as_text(root) -> str:
    return "".join(
        str(pq.read_table(path).to_pylist())
        for path in Path(root).rglob("part-*.parquet")
    )


def collect_redacted_bodies(spark, feed: str, bodies: list, *puuids) -> list:
    fetches_df = frame(
        spark, feed, [make_fetch(seq, body) for seq, body in enumerate(bodies)]
    )
    mentions_df = ErasedPlayers.of(fingerprint_players(ids(spark, *puuids))).mentions(
        extract_listed_players(fetches_df, feed)
    )
    return [
        body
        for _, body in collect_tuples(
            redacted(fetches_df, feed, mentions_df, len(bodies)), "fetch_seq", "body"
        )
    ]


def test_redacts_only_pii_fields_from_valid_body_and_preserves_other_values_verbatim(
    spark,
):
    other_fields = '"gold":7.0,"big":1e400,"deep":{"puuid":"kept","list":[1, "]}"]},"odd":"\\ud83d \\""'
    participants = '{"puuid":"b","summonerName":"Bo"},null,{"pu\\u0075id" : "\\u0061",\n"summonerName":null,%s},{"puuid":7}'
    body = ' {"note":"a","info":{"participants":[%s],"queueId":1.0}}\n'
    unmatched_body = '{ "info": {"participants": [{"puuid": "A"}], "note": "a"} }'
    expected = (
        body.strip()
        % f'{{"puuid":"b","summonerName":"Bo"}},null,{{{other_fields}}},{{}}'
    )
    actual = collect_redacted_bodies(
        spark,
        "match_fetches",
        [body % (participants % other_fields), unmatched_body],
        "a",
        "7",
        "a",
        None,
    )
    assert actual == [expected, unmatched_body]


def test_nulls_invalid_body_containing_erased_id_at_any_offset(spark):
    matched_bodies = [
        "é" * offset + "x" * padding + "sööner"
        for offset in range(120, 131)
        for padding in (0, 1)
    ]
    matched_bodies += [
        "." * 300_000 + "ab",
        json.dumps({"entries": [{"puuid": "ab", "wins": "1"}]}),
    ]
    unmatched_bodies = ["", None, "sööne", "a b AB", "{"]
    assert (
        collect_redacted_bodies(
            spark, "ladder_fetches", matched_bodies + unmatched_bodies, "sööner", "ab"
        )
        == [None] * len(matched_bodies) + unmatched_bodies
    )


def test_closed_account_stays_erased_after_full_refresh_and_input_is_unchanged(
    spark, folder, tmp_path
):
    original_files = {path: path.read_bytes() for path in Path(folder).iterdir()}
    assert (
        collect_tuples(player_erasure(spark, folder, output_dir=str(tmp_path)))
        == EXPECTED_REPORT
    )
    assert {
        path: path.read_bytes() for path in Path(folder).iterdir()
    } == original_files

    new_fetches_df = frame(
        spark, "match_fetches", [make_match_fetch(9, 7, [{"puuid": "new-id"}])]
    )
    Landing(spark, str(tmp_path)).deliver("match_fetches", new_fetches_df)
    facts_df = full_refresh(spark, str(tmp_path), output_dir=str(tmp_path))
    assert collect_tuples(facts_df.filter("match_id = 7"), "puuid") == [
        ("new-id",),
        ("open-id",),
    ]
    players_df = read_table(spark, str(tmp_path), "players")
    assert collect_tuples(players_df, "leaderboard_rank", "puuid") == [
        (2, "open-id"),
        (3, "Closed-Id"),
    ]
    assert "closed-" not in read_all_parquet_as_text(tmp_path)


def test_restart_resumes_pending_erasure_and_later_erasure_purges_old_versions(
    spark, folder, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path), folder)
    with stopping_at_write("match_fetches"):
        erase_players(ids(spark, "closed-id"), warehouse)
    assert not warehouse.table("match_fetches").exists()
    assert collect_tuples(erase_players(ids(spark), warehouse)) == EXPECTED_REPORT

    erase_players(ids(spark, "open-id"), warehouse)
    assert all(
        len(warehouse.table(table_name).versions(9)) == 1 for table_name in SCHEMAS
    )
    assert "open-id" not in read_all_parquet_as_text(
        tmp_path
    ) and "closed-" not in read_all_parquet_as_text(tmp_path)


def test_files_from_previous_run_are_reported_but_not_deleted(spark, folder, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), folder)
    warehouse.facts.replace(warehouse.facts.read())
    [previous_dir] = (Path(location).parent for location in warehouse.facts.locations())
    with simulate_new_application(), pytest.raises(
        IncompleteErasureError, match=previous_dir.name
    ):
        erase_players(ids(spark, "closed-id"), warehouse)
    assert previous_dir.exists() and warehouse.read_facts().count() == 2


def test_job_fails_if_erased_player_remains_in_output(spark, folder):
    with mock.patch.object(erasure, "redacted", lambda df, *_: df), pytest.raises(
        IncompleteErasureError
    ):
        player_erasure(spark, folder)


def test_rejects_in_place_erasure_of_landing_files(spark, folder):
    with pytest.raises(ValueError, match="another folder"):
        player_erasure(spark, folder, output_dir=folder)
