"""Tests for response body validation. The malformed bodies are synthetic."""

import json

from ladderworks.operators.matches import parse_matches
from ladderworks.plans.feeds.scans import (
    flatten_participants,
    ladder_entries_scan,
    match_documents_scan,
)
from ladderworks.sources.warehouse import Warehouse
from tests.support import (
    at,
    make_fetch,
    frame,
    ladder_fetch,
    make_match_fetch,
    epoch_millis,
    collect_tuples,
)


def with_participant(text: str) -> str:
    return '{"info": {"gameId": 5, "participants": [{"puuid": "a"}, ' + text + "]}}"


BODIES_BY_OUTCOME = {
    "failed": [None],
    "unreadable": [
        *["", " ", "null", "[]", "[{}]", '"text"', "7", "<html></html>"],
        *[
            '{"info": {"gameId": 1',
            '{"info": {"gameId": "x"',
            '{"info": {"participants": [{}',
        ],
        *["{} x", "{}{}", "{},{}", "{}}", "{}]}", '{}, "x": 1'],
        '{"info": {"participants": [{}]}},{"_end":true}]} junk',
        *["{'a': 1}", '{"a": NaN}', '{"a": 01}', '{"a": 1,}', '{"a": "\t"}', "{a: 1}"],
    ],
    "mistyped": [
        *[
            '{"info": []}',
            '{"info": ""}',
            '{"info": {"participants": {}}}',
            '{"info": {"participants": ""}}',
        ],
        *['{"info": {"gameId": "5"}}', '{"info": {"gameId": 9223372036854775808}}'],
        *map(
            with_participant,
            ["5", '""', "[]", '{"win": 1}', '{"win": "true"}', '{"kills": ""}'],
        ),
        *map(
            with_participant,
            [
                '{"kills": "7"}',
                '{"kills": 7.0}',
                '{"deaths": 7e0}',
                '{"assists": 2147483648}',
            ],
        ),
    ],
    "no_info": [
        "{}",
        " {\n} ",
        '{"info": null}',
        '{"info": {}}',
        '{"Info": {"gameId": "x"}}',
    ],
    "no_participants": [
        '{"info": {"other": null}}',
        '{"info": {"gameId": 5}}',
        '{"info": {"participants": null}}',
        '{"info": {"participants": []}}',
    ],
    "ok": [
        *map(
            with_participant,
            ["null", "{}", '{"puuid": 7}', '{"Kills": "7"}', '{"kills": -2147483648}'],
        ),
        '{"\\u0069nfo": {"participants": [{}], "gameCreation": "soon", "queueId": []}}',
        '{"info": {"participants": [{}]}, "_end": 1, "_bad": 1, "_values": 1}',
    ],
}


def test_classifies_bodies_and_quarantines_invalid_ones(spark, data, tmp_path):
    cases = list(
        enumerate(
            (outcome, body)
            for outcome, bodies in BODIES_BY_OUTCOME.items()
            for body in bodies
        )
    )
    data_dir = data(
        match_fetches=[make_fetch(seq, body, match_ref="M") for seq, (_, body) in cases]
    )

    result_df = match_documents_scan(spark, data_dir, output_dir=str(tmp_path))

    assert collect_tuples(result_df, "fetch_seq", "outcome") == [
        (seq, outcome) for seq, (outcome, _) in cases
    ]
    quarantine_df = (
        Warehouse(spark, str(tmp_path)).table("quarantine/match_documents").read()
    )
    invalid_rows = [
        (seq, outcome, body)
        for seq, (outcome, body) in cases
        if outcome in ("unreadable", "mistyped")
    ]
    assert (
        collect_tuples(quarantine_df, "fetch_seq", "reject_reason", "body")
        == invalid_rows
    )


def test_validation_is_unaffected_by_column_pruning(spark):
    fetches_df = frame(
        spark,
        "match_fetches",
        [make_fetch(1, with_participant('{"kills": "7"}'), match_ref="M")],
    )
    assert collect_tuples(parse_matches(fetches_df).select("match_id")) == [(None,)]


def test_unvalidated_fields_parse_as_null_on_type_mismatch(spark):
    records = [
        make_match_fetch(
            1,
            1,
            [{}],
            gameCreation=epoch_millis(5),
            gameDuration=60,
            gameVersion="7.1",
            queueId=2,
        ),
        make_match_fetch(
            2,
            1,
            [{}],
            gameCreation=str(epoch_millis(5)),
            gameDuration=60.0,
            gameVersion=7.1,
            queueId=2**31,
        ),
        make_match_fetch(3, 1, [{}], gameCreation=0, gameDuration=None, queueId=True),
    ]
    parsed_df = parse_matches(frame(spark, "match_fetches", records))
    assert collect_tuples(
        parsed_df,
        "fetch_seq",
        "sound",
        "started_at",
        "duration_seconds",
        "game_version",
        "queue_id",
    ) == [
        (1, True, at(5), 60, "7.1", 2),
        (2, True, None, None, None, None),
        (3, True, None, None, None, None),
    ]


def test_defaults_fill_missing_fields_but_not_explicit_nulls(spark, data):
    entries = [
        {"puuid": "a"},
        {
            "puuid": "b",
            "leaguePoints": None,
            "rank": None,
            "wins": None,
            "veteran": None,
        },
        None,
    ]
    result_df = ladder_entries_scan(
        spark, data(ladder_fetches=[ladder_fetch(1, entries)])
    )
    assert collect_tuples(
        result_df,
        "entry_pos",
        "puuid",
        "league_points",
        "division",
        "wins",
        "losses",
        "veteran",
    ) == [
        (0, "a", 0, "N/A", 0, 0, False),
        (1, "b", 0, None, None, 0, None),
        (2, None, 0, "N/A", 0, 0, False),
    ]


def test_flatten_participants_uses_game_id_and_skips_row_validation(spark, data):
    participants = [
        {"puuid": "a", "extra": 1},
        None,
        {"puuid": "a", "summonerName": {"x": [1]}},
    ]
    record = make_match_fetch(1, 3, participants, ref="M99")
    result_df = flatten_participants(spark, data(match_fetches=[record, record]))
    assert collect_tuples(
        result_df,
        "participant_pos",
        "match_id",
        "puuid",
        "summoner_name",
        "lp",
        "ladder_rank",
    ) == [
        (0, 3, "a", None, 0, 0),
        (1, 3, None, None, 0, 0),
        (2, 3, "a", json.dumps({"x": [1]}, separators=(",", ":")), 0, 0),
    ]
