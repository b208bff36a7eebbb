"""End-to-end job tests on small datasets with hand-computed expected results. Malformed response bodies are synthetic."""

import logging
from datetime import date
from decimal import Decimal

import pytest

from ladderworks.jobs import discover_jobs
from ladderworks.sources.warehouse import Warehouse
from tests.support import (
    at,
    make_batch_row,
    fact,
    make_fetch,
    make_full_match,
    ladder_fetch,
    make_match_fetch,
    epoch_millis,
    make_player,
    collect_tuples,
)

JOBS = discover_jobs()
HOUR, DAY = 60, 24 * 60


@pytest.fixture
def run(spark, data):
    """Return a function that runs a job on the given tables and collects its sorted rows."""
    return lambda name, options=None, **tables: collect_tuples(
        JOBS[name](spark, data(**tables), **(options or {}))
    )


def make_counters(kills, deaths, assists) -> dict:
    return {"kills": kills, "deaths": deaths, "assists": assists}


def entry(puuid, points) -> dict:
    return {"puuid": puuid, "leaguePoints": points}


def make_pick(champion, win) -> dict:
    return {"championName": champion, "win": win}


def make_history_fetch(seq, puuid, *match_refs, **columns) -> dict:
    return make_fetch(seq, list(match_refs), puuid=puuid, **columns)


class TestLoads:
    def test_upsert_actions(self, run):
        facts = [
            fact(1, puuid, **make_counters(1, None, 3))
            for puuid in ("alone", "erased", "same")
        ]
        batch_rows = [
            make_batch_row(1, 1, "same", **make_counters(9, 9, 9)),
            make_batch_row(
                2, 1, "same", champion_name="Other", **make_counters(1, None, 3)
            ),
            make_batch_row(3, 1, "erased", **make_counters(None, None, 3)),
            make_batch_row(4, 1, "Same", **make_counters(4, 5, 6)),
            make_batch_row(5, 1, "alone", champion_name="c" * 51),
        ]
        assert run(
            "upsert_actions", participant_stats=facts, participant_batches=batch_rows
        ) == [
            (1, "Same", "insert", None, None, None, 4, 5, 6),
            (1, "alone", "untouched", 1, None, 3, 1, None, 3),
            (1, "erased", "update", 1, None, 3, None, None, 3),
            (1, "same", "unchanged", 1, None, 3, 1, None, 3),
        ]

    def test_etl_run_counts(self, run):
        duplicated_fetch = make_match_fetch(1, 1, [{"puuid": "a"}, {"puuid": "b"}, {}])
        other_fetches = [
            make_match_fetch(2, 1, [{"puuid": "c"}]),
            make_fetch(3, "{", match_ref="M2"),
            make_match_fetch(4, 3, [{}]),
        ]
        counts = run(
            "etl_run_counts",
            {"seeds_per_ladder": 1},
            players=[
                make_player(1, "a", 1),
                make_player(2, "a", 4),
                make_player(1, "b", 2),
            ],
            history_fetches=[
                make_history_fetch(1, "a", "M1", None, "M2", "M1"),
                make_history_fetch(2, "b", "M3"),
            ],
            match_fetches=[duplicated_fetch, duplicated_fetch, *other_fetches],
            participant_stats=[fact(1, "a"), fact(9, "b")],
        )
        assert dict(counts) == {
            "players": 3,
            "seeds": 1,
            "match_refs": 2,
            "documents": 2,
            "participant_rows": 4,
            "rejected_rows": 1,
            "new_keys": 2,
            "known_keys": 1,
        }

    def test_fill_ladder_placeholders(self, run):
        standings = [
            (3, "a", 2, 30),
            (2, "a", 2, 20),
            (1, "a", 5, 99),
            (1, "b", 7, None),
        ]
        rows = run(
            "fill_ladder_placeholders",
            players=[
                make_player(ladder, puuid, rank, league_points=points)
                for ladder, puuid, rank, points in standings
            ],
            participant_stats=[fact(1, puuid, lp=1, ladder_rank=50) for puuid in "abc"],
        )
        assert [(row[1], *row[-2:]) for row in rows] == [
            ("a", 20, 2),
            ("b", None, 7),
            ("c", 1, 50),
        ]

    def test_participant_rejects(self, run):
        batch_rows = [
            *[make_batch_row(1, None, None)] * 2,
            make_batch_row(2, 1, None, summoner_name="n" * 101),
            make_batch_row(3, 1, "p" * 101),
            make_batch_row(4, 1, "", summoner_name=" " * 101, champion_name="c" * 51),
            make_batch_row(15, 1, "p", champion_name="c" * 51),
            make_batch_row(
                16, 1, "😀" * 100, summoner_name="é" * 100, champion_name="語" * 50
            ),
        ]
        assert run("participant_rejects", participant_batches=batch_rows) == [
            (1, 0, None, None, "null_match_id"),
            (2, 0, 1, None, "null_puuid"),
            (3, 0, 1, "p" * 101, "puuid_too_long"),
            (4, 0, 1, "", "name_too_long"),
            (15, 1, 1, "p", "champion_too_long"),
        ]

    def test_quarantine_recovery(self, spark, data, tmp_path, caplog):
        def make_participant(puuid, kills, **fields):
            return {
                "puuid": puuid,
                "championName": f"C{kills}",
                "kills": kills,
                **fields,
            }

        unrecoverable = [
            {"kills": value}
            for value in ("7.0", " 7", "7\n", "+7", "٧", "2147483648", 7.0, True)
        ]
        unrecoverable += [{"win": value} for value in (2, "1", "true", 1.0)]
        fetches = [
            make_match_fetch(
                1,
                1,
                [
                    make_participant("corrected", "1"),
                    make_participant("new", "-02", win=1),
                    make_participant("stored", "3"),
                    None,
                ],
            ),
            make_match_fetch(
                2,
                1,
                [make_participant("corrected", 4), make_participant("overtaken", 5)],
            ),
            *[
                make_match_fetch(
                    3,
                    "1",
                    [
                        make_participant("overtaken", None, win=0),
                        make_participant("new", 7, win=False),
                    ],
                )
            ]
            * 2,
            make_fetch(4, '{"info": {"gameId": "1"', match_ref="M1"),
            *[
                make_match_fetch(seq, 1, [make_participant("lost", "1"), invalid])
                for seq, invalid in enumerate(unrecoverable, 5)
            ],
        ]
        data_dir = data(
            match_fetches=fetches,
            participant_stats=[fact(1, "stored"), fact(1, "unnamed")],
        )
        caplog.set_level(logging.INFO, "ladderworks")
        for _ in range(2):
            facts_df = JOBS["quarantine_recovery"](
                spark, data_dir, output_dir=str(tmp_path)
            )
            assert collect_tuples(
                facts_df, "puuid", "champion_name", "win", "kills", "recovered"
            ) == [
                ("corrected", "C4", None, 4, False),
                ("new", "C-02", True, 7, True),
                ("overtaken", "C5", None, None, True),
                ("stored", None, None, 3, True),
                ("unnamed", None, None, None, False),
            ]
        assert (
            "quarantine recovery: {'repaired_bodies': 2, 'unrepaired_bodies': 13}"
            in caplog.messages
        )
        rejects_df = (
            Warehouse(spark, str(tmp_path)).table("quarantine/repaired_matches").read()
        )
        assert collect_tuples(
            rejects_df, "fetch_seq", "participant_pos", "reject_reason"
        ) == [(1, 3, "null_puuid")]


class TestLadders:
    def test_summoner_lookup(self, run):
        responses = [
            ("s1", ("old", 1)),
            ("s1", (None, 2)),
            ("s1", None),
            ("s2", None),
            ("7", ("x", 3)),
            ("S3", ("y", 4)),
        ]
        summoner_fetches = [
            make_fetch(seq, body, summoner_id=key)
            for seq, (key, body) in enumerate(responses)
        ]
        ladder_fetches = [
            ladder_fetch(
                1, [{"summonerId": "s1", "puuid": "own"}, {"summonerId": "s2"}]
            ),
            ladder_fetch(
                2, [{"summonerId": "s3"}, {"summonerId": "s3"}, {"summonerId": 7}, {}]
            ),
            ladder_fetch(3, [{"summonerId": "unsound", "wins": "1"}]),
        ]
        assert run(
            "summoner_lookup",
            ladder_fetches=ladder_fetches,
            summoner_fetches=summoner_fetches,
        ) == [
            ("s1", True, None, 2),
            ("s2", False, None, None),
            ("s3", False, None, None),
        ]

    def test_leaderboard_changes(self, run):
        players = [
            make_player(1, puuid, rank, league_points=10 - rank)
            for rank, puuid in enumerate("abcd", 1)
        ]
        new_entries = [
            entry("a", 9),
            entry("b", 12),
            entry("c", 5),
            entry(None, 4),
            {"puuid": "e"},
        ]
        fetches = [ladder_fetch(1, new_entries), ladder_fetch(2, [{}])]
        assert run(
            "leaderboard_changes",
            players=[*players, make_player(2, "a", 1)],
            ladder_fetches=fetches,
        ) == [
            (1, "a", 1, 2, "down", 0),
            (1, "b", 2, 1, "up", 4),
            (1, "c", 3, 3, "same", -2),
            (1, "d", 4, None, "left", None),
            (1, "e", None, 5, "entered", None),
        ]

    def test_leaderboard_top_k(self, run):
        new_entries = [
            entry("cut", -1),
            entry("a", None),
            entry(None, 5),
            entry("a", 5),
        ]
        fetches = [
            ladder_fetch(1, [entry("old", 99)]),
            ladder_fetch(2, new_entries),
            ladder_fetch(3, []),
        ]
        assert run("leaderboard_top_k", {"size": 3}, ladder_fetches=fetches) == [
            (1, 1, None, 5, "no_puuid"),
            (1, 2, "a", 5, None),
            (1, 3, "a", 0, "repeated_player"),
        ]

    def test_ladder_cutoff_daily(self, run):
        fetches = [
            ladder_fetch(
                1,
                [entry("p", 10 * n) for n in range(1, 22)] + [None],
                fetched_at=at(DAY - 1),
            ),
            ladder_fetch(2, [entry("earlier that day", 999)], fetched_at=at(5)),
            ladder_fetch(3, [entry("p", 1)], fetched_at=at(DAY)),
            ladder_fetch(4, [entry("p", 7)], fetched_at=at(DAY)),
            ladder_fetch(5, [], fetched_at=at(DAY + 1)),
        ]
        assert run("ladder_cutoff_daily", ladder_fetches=fetches) == [
            (1, date(2025, 3, 1), 22, 210, 20, None, 105.0),
            (1, date(2025, 3, 2), 1, 7, None, None, 7.0),
        ]

    @pytest.mark.parametrize(
        "as_of, later",
        [(None, 0), ("2025-03-05T06:00:00", 2), ("2025-03-05T06:00:00+01:00", 1)],
    )
    def test_leaderboard_freshness(self, run, as_of, later):
        no_longer_polled, failing, healthy, never_usable, never_fetched = range(1, 6)
        fetches = [
            ladder_fetch(
                1, [entry("a", 1)], no_longer_polled, fetched_at=at(10 * HOUR)
            ),
            ladder_fetch(2, [entry("a", 1)], failing, fetched_at=at(90 * HOUR)),
            *[ladder_fetch(3, [entry("a", 1)], healthy, fetched_at=at(97 * HOUR))] * 2,
            ladder_fetch(4, [], never_usable, fetched_at=at(98 * HOUR)),
            make_fetch(5, None, ladder_id=failing, fetched_at=at(100 * HOUR)),
        ]
        players = [make_player(never_fetched, "a", 1)]
        assert run(
            "leaderboard_freshness",
            {"as_of": as_of},
            ladder_fetches=fetches,
            players=players,
        ) == [
            (no_longer_polled, "overdue", 1, 1, at(10 * HOUR), 90 + later),
            (failing, "stale", 2, 1, at(90 * HOUR), 10 + later),
            (healthy, "current", 1, 1, at(97 * HOUR), 3 + later),
            (never_usable, "missing", 1, 0, None, None),
            (never_fetched, "unfetched", 0, 0, at(-HOUR), 101 + later),
        ]


class TestCrawl:
    def test_distinct_match_ids(self, run):
        fetches = [
            *[make_history_fetch(1, "a", "M1", "M1", None, "m1")] * 2,
            make_history_fetch(2, "a", "M1"),
            make_history_fetch(3, "b", "M1", ""),
        ]
        assert run("distinct_match_ids", history_fetches=fetches) == [
            ("", 1, 1),
            ("M1", 2, 3),
            ("m1", 1, 1),
        ]

    def test_fetch_backlog(self, run):
        throttled = make_fetch(3, None, match_ref="M2", http_status=429)
        rows = run(
            "fetch_backlog",
            players=[make_player(1, "a", 8), make_player(2, "a", 3)],
            history_fetches=[
                make_history_fetch(1, "a", "M1", "M2"),
                make_history_fetch(2, "b", "M2", "M3", "M4", fetched_at=at(0)),
            ],
            match_fetches=[
                *[
                    make_match_fetch(1, 1, [{}]),
                    make_match_fetch(2, 2, []),
                    throttled,
                    throttled,
                ],
                *[
                    make_fetch(4, "{", match_ref="M3"),
                    make_fetch(5, None, match_ref="M3", http_status=None),
                ],
            ],
        )
        assert rows == [
            ("M2", at(0), 3, 2, 429),
            ("M3", at(0), None, 2, None),
            ("M4", at(0), None, 0, None),
        ]

    @pytest.fixture
    def crawl(self):
        valid_fetch = make_match_fetch(
            1,
            1,
            [{}, {}],
            gameCreation=epoch_millis(5),
            gameDuration=60,
            gameVersion="7.1.2",
            queueId=4,
        )
        return {
            "players": [
                make_player(1, "a", 1),
                make_player(2, "a", 1),
                make_player(2, "b", 30),
            ],
            "history_fetches": [
                *[
                    make_history_fetch(1, "a", "M9"),
                    make_history_fetch(2, "a", "M1", "M2", "M3"),
                    make_history_fetch(3, "unlisted", "M9"),
                ],
                make_history_fetch(4, "b", "M1", *[None] * 8, "M4", "M9"),
            ],
            "match_fetches": [
                *[
                    valid_fetch,
                    valid_fetch,
                    make_fetch(2, "{", match_ref="M1"),
                    make_match_fetch(3, 9, [{}]),
                ],
                *[
                    make_fetch(4, "{", match_ref="M2"),
                    make_fetch(5, None, match_ref="M2"),
                    make_fetch(6, None, match_ref="M3"),
                ],
            ],
        }

    def test_seed_match_worklist(self, run, crawl):
        expected = [
            ("M1", 2, "ready"),
            ("M2", 1, "unsound"),
            ("M3", 1, "failed"),
            ("M4", 1, "missing"),
        ]
        assert run("seed_match_worklist", **crawl) == expected

    def test_selected_match_documents(self, spark, data, crawl):
        selected_df = JOBS["selected_match_documents"](spark, data(**crawl))
        columns = [
            "fetch_seq",
            "match_ref",
            "match_id",
            "started_at",
            "duration_seconds",
            "game_version",
            "queue_id",
        ]
        assert collect_tuples(selected_df, *columns) == [
            (1, "M1", 1, at(5), 60, "7.1.2", 4)
        ]


class TestPlayers:
    def test_recent_matches_per_player(self, run):
        facts = [
            fact(n, "a", champion_name="Bo", win=True, **make_counters(n, 0, 1))
            for n in (9, 30, 4)
        ] + [fact(1, "b")]
        assert run(
            "recent_matches_per_player", {"count": 2}, participant_stats=facts
        ) == [
            ("a", 1, 30, "Bo", True, 30, 0, 1),
            ("a", 2, 9, "Bo", True, 9, 0, 1),
            ("b", 1, 1, None, None, None, None, None),
        ]

    def test_player_detail_stats(self, run):
        facts = [
            fact(
                1,
                "a",
                summoner_name="Old",
                champion_name="Bo",
                win=True,
                **make_counters(3, 4, 1),
            ),
            fact(
                2,
                "a",
                summoner_name="New",
                champion_name="bo",
                win=True,
                **make_counters(None, 0, 2),
            ),
            fact(3, "a"),
            fact(1, "b", win=False, **make_counters(2, 0, 3)),
        ]
        assert run(
            "player_detail_stats",
            participant_stats=facts,
            players=[make_player(1, "a", 9), make_player(2, "a", 4)],
        ) == [
            ("a", "New", 4, 3, 2, Decimal("66.6667"), 3, 4, 3, 1.5, 2),
            ("b", None, None, 1, 0, 0, 2, 0, 3, 5.0, 0),
        ]

    def test_player_top_champions(self, run):
        games = [
            ("Zed", None),
            ("Zed", False),
            ("Yu", True),
            ("al", False),
            ("Bo", False),
            (None, True),
        ]
        facts = [
            fact(n, "a", champion_name=champion, win=win)
            for n, (champion, win) in enumerate(games)
        ]
        assert run("player_top_champions", participant_stats=facts) == [
            ("a", 1, "Zed", 2, 0, 0, 0.4),
            ("a", 2, "Yu", 1, 1, 100, 0.2),
            ("a", 3, "Bo", 1, 0, 0, 0.2),
        ]


class TestChampions:
    def test_champion_combat_stats(self, run):
        facts = [
            fact(1, "a", champion_name="Bo", win=True, **make_counters(2, 1, 4)),
            fact(1, "b", win=True, **make_counters(6, 0, 0)),
            fact(1, "c", champion_name="Bo", win=True, **make_counters(50, None, 0)),
            fact(1, "d", champion_name="Cy", win=False, **make_counters(0, 0, 3)),
            fact(2, "a", champion_name="Bo", win=False, **make_counters(2, 3, 2)),
        ]
        assert run("champion_combat_stats", participant_stats=facts) == [
            ("Bo", 2, 2.0, 2.0, 3.0, 2.5, 0.4),
            ("Cy", 1, 0.0, 0.0, 3.0, 3.0, None),
        ]

    def test_champion_stats_by_patch(self, run):
        fetches = [
            make_match_fetch(
                1,
                1,
                [make_pick("Bo", True), make_pick(None, True)],
                gameVersion="7.10.311",
                queueId=4,
            ),
            make_match_fetch(2, 1, [make_pick("Refetched", True)], gameVersion="8.1"),
            make_match_fetch(3, 2, [make_pick("Bo", False)], gameVersion="7.10"),
        ]
        assert run("champion_stats_by_patch", match_fetches=fetches) == [
            ("all", None, None, "Bo", 2, 1, 50),
            ("patch", "7.10", None, "Bo", 2, 1, 50),
            ("patch_queue", "7.10", None, "Bo", 1, 0, 0),
            ("patch_queue", "7.10", 4, "Bo", 1, 1, 100),
            ("queue", None, None, "Bo", 1, 0, 0),
            ("queue", None, 4, "Bo", 1, 1, 100),
        ]

    def test_champion_stats_by_standing(self, run):
        games = [
            ("a", "Bo", True),
            ("a", "Bo", None),
            ("a", "Bo", False),
            ("a", "Cy", True),
            ("b", "Bo", True),
        ]
        games += [("c", "Bo", False), ("d", "Bo", True), ("d", None, True)]
        rows = run(
            "champion_stats_by_standing",
            players=[
                make_player(1, "a", 90),
                make_player(2, "a", 20),
                make_player(1, "b", 21),
            ],
            participant_stats=[
                fact(n, puuid, champion_name=champion, win=win)
                for n, (puuid, champion, win) in enumerate(games)
            ],
        )
        assert rows == [
            ("listed", "Bo", 1, 1, 100, 1, 1.0),
            ("top_20", "Bo", 3, 1, Decimal("33.3333"), 1, 0.75),
            ("top_20", "Cy", 1, 1, 100, 1, 0.25),
            ("unlisted", "Bo", 2, 1, 50, 2, 1.0),
        ]

    def test_champion_daily_trend(self, run):
        picks_by_start = {DAY - 1: [make_pick("Bo", True), make_pick("Cy", None)]} | {
            n * DAY: [make_pick("Bo", False)] for n in (6, 7)
        }
        fetches = [
            make_match_fetch(start, start, picks, gameCreation=epoch_millis(start))
            for start, picks in picks_by_start.items()
        ]
        undated_fetch = make_match_fetch(1, 1, [make_pick("Bo", True)], gameCreation=0)
        assert run("champion_daily_trend", match_fetches=[*fetches, undated_fetch]) == [
            ("Bo", date(2025, 3, 1), 1, 1, 0.5, 1, 100.0),
            ("Bo", date(2025, 3, 7), 1, 0, 1.0, 2, 50.0),
            ("Bo", date(2025, 3, 8), 1, 0, 1.0, 2, 0.0),
            ("Cy", date(2025, 3, 1), 1, 0, 0.5, 1, 0.0),
        ]

    def test_champion_team_combos(self, run):
        def make_match(match_id, **champions):
            rows = make_full_match(match_id, list("abcde"), list("vwxyz"))
            return [
                row | {"champion_name": champions.get(row["puuid"])} for row in rows
            ]

        facts = [
            row
            for n in range(4)
            for row in make_match(n, a="Bo", b="Al", c="Bo", d="Cy", v="Cy", w="Di")
        ]
        facts += [
            *make_match(4, a="Al", v="Al", w="Bo", x="Cy"),
            *make_match(5, a="Cy", b="Di")[:-1],
        ]
        assert run("champion_team_combos", participant_stats=facts) == [
            ("Al", "Bo", None, 5, 4, 80, pytest.approx(0.5 / (0.6 * 0.5))),
            ("Al", "Bo", "Cy", 5, 4, 80, pytest.approx(0.5 / (0.6 * 0.5 * 0.9))),
            ("Al", "Cy", None, 5, 4, 80, pytest.approx(0.5 / (0.6 * 0.9))),
            ("Bo", "Cy", None, 5, 4, 80, pytest.approx(0.5 / (0.5 * 0.9))),
        ]


class TestAudits:
    def test_document_key_census(self, run):
        ladder_fetches = [
            *[ladder_fetch(2, [{"puuid": "a", "new": None}, None])] * 2,
            ladder_fetch(1, [{"puuid": None}]),
        ]
        match_fetches = [
            make_match_fetch(7, 1, [{"Win": {"inner": 1}}]),
            make_match_fetch(8, 1, [{"unsound": 1, "kills": "1"}]),
        ]
        assert run(
            "document_key_census",
            ladder_fetches=ladder_fetches,
            match_fetches=match_fetches,
        ) == [
            ("entry", "new", 0, 1, 2, at(2)),
            ("entry", "puuid", 1, 1, 1, at(1)),
            ("participant", "Win", 1, 0, 0, at(7)),
        ]

    def test_match_ref_conflicts(self, spark, data):
        id_ref_pairs = [
            (1, "A"),
            (1, "B"),
            (2, "B"),
            (1, "A"),
            (3, "C"),
            (3, "C"),
            (None, "C"),
        ]
        fetches = [
            make_match_fetch(seq, match_id, [{}], match_ref)
            for seq, (match_id, match_ref) in enumerate(id_ref_pairs)
        ]
        conflicts_df = JOBS["match_ref_conflicts"](spark, data(match_fetches=fetches))
        assert collect_tuples(
            conflicts_df,
            "match_id",
            "match_ref",
            "first_seq",
            "refs_of_game",
            "games_of_ref",
        ) == [
            (1, "A", 0, 2, 1),
            (1, "B", 1, 2, 2),
            (2, "B", 2, 1, 2),
        ]

    def test_match_integrity_audit(self, run):
        def make_match(match_id, **first_row_overrides):
            rows = make_full_match(match_id, list("abcde"), list("vwxyz"))
            rows = [
                row | {"champion_name": f"c{position % 5}"} | make_counters(1, 1, 1)
                for position, row in enumerate(rows)
            ]
            return [rows[0] | first_row_overrides, *rows[1:]]

        cases = [
            {},
            {"kills": None},
            {"champion_name": "c1", "deaths": None},
            {"win": False},
            {"win": None},
        ]
        facts = [
            row
            for n, overrides in enumerate(cases)
            for row in make_match(n, **overrides)
        ] + make_match(5, win=None)[:2]
        assert run("match_integrity_audit", participant_stats=facts) == [
            (0, 10, 5, 5, 0, 10, 0, "ok"),
            (1, 10, 5, 5, 0, 9, 1, "incomplete"),
            (2, 10, 5, 5, 0, 10, 1, "repeated_champion"),
            (3, 10, 4, 6, 0, 10, 0, "unbalanced"),
            (4, 10, 4, 5, 1, 10, 0, "undecided"),
            (5, 2, 1, 0, 1, 2, 0, "odd_size"),
        ]

    def test_stored_landed_reconciliation(self, run):
        participants = [
            {"puuid": "a"},
            {"puuid": "a", "kills": 9},
            {"puuid": "b", "deaths": 0},
            {"puuid": "e"},
            {},
        ]
        participants.append({"puuid": "c", "win": True, "assists": 1})
        fetches = [
            make_match_fetch(1, 1, [{"puuid": "d"}]),
            make_match_fetch(2, 1, participants),
            make_match_fetch(3, 2, participants),
        ]
        facts = [*[fact(1, puuid) for puuid in "abcd"], fact(3, "a")]
        assert run(
            "stored_landed_reconciliation",
            participant_stats=facts,
            match_fetches=fetches,
        ) == [
            (1, "a", "equal", ""),
            (1, "b", "counters_differ", "deaths"),
            (1, "c", "kept_differs", "win,assists"),
            (1, "d", "only_stored", None),
            (1, "e", "only_landed", None),
        ]

    def test_collection_coverage(self, run):
        def make_totals(puuid, wins, losses=0):
            return {"puuid": puuid, "wins": wins, "losses": losses}

        first_entries = [
            make_totals("a", None),
            make_totals("a", 5, 5),
            make_totals("a", 0),
            make_totals("reset", 9),
            make_totals("once", 1),
        ]
        last_entries = [
            make_totals("a", 8, 6),
            make_totals("a", 99),
            make_totals("reset", 0),
            {"puuid": "once", "wins": 5},
        ]
        ladder_fetches = [
            ladder_fetch(20, last_entries),
            ladder_fetch(21, first_entries, fetched_at=at(10)),
        ]
        participants = [{"puuid": "a"}, {"puuid": "a"}, {"puuid": "reset"}]
        match_fetches = [
            make_match_fetch(seq, n, participants, gameCreation=epoch_millis(n))
            for seq, n in enumerate([10, 15, 15, 20, 21])
        ]
        assert run(
            "collection_coverage",
            ladder_fetches=ladder_fetches,
            match_fetches=match_fetches,
        ) == [
            (1, "a", at(10), at(20), 4, 2, 0.5),
            (1, "reset", at(10), at(20), -9, 2, None),
        ]


class TestStreams:
    def test_stream_new_match_ids(self, run):
        fetches = [
            make_history_fetch(1, "a", None, "M1", "M1", *[None] * 7, "M2"),
            make_history_fetch(2, "b", "M1", ""),
        ]
        fetches += [
            make_history_fetch(3, "c", "M1", "M2"),
            make_history_fetch(4, "d", "M2"),
        ]
        assert run("stream_new_match_ids", history_fetches=fetches) == [
            ("", "b", 2, at(2), 1),
            ("M1", "a", 1, at(1), 1),
            ("M2", "c", 3, at(3), 1),
        ]

    def test_stream_fetch_health(self, run):
        throttled = make_fetch(2, None, match_ref="M", http_status=429)
        late_fetch = make_fetch(
            500, None, match_ref="M", http_status=None, fetched_at=at(59)
        )
        fetches = [
            make_match_fetch(1, 1, []),
            throttled,
            throttled,
            make_match_fetch(3, 1, []),
            make_match_fetch(60, 1, []),
            late_fetch,
        ]
        assert run(
            "stream_fetch_health",
            match_fetches=fetches,
            ladder_fetches=[make_fetch(2, "{", ladder_id=1)],
        ) == [
            ("ladder", at(0), 1, 0, 0, 0, 0.0),
            ("match", at(0), 4, 2, 1, 1, 0.5),
            ("match", at(HOUR), 1, 0, 0, 0, 0.0),
        ]

    def test_stream_point_changes(self, run):
        snapshots = [
            [entry("a", 10), entry("b", 1)],
            [entry("a", None), entry("a", 7), entry("a", 99)],
            [entry("a", 7)],
        ]
        fetches = [
            ladder_fetch(seq, entries)
            for seq, entries in enumerate([*snapshots, [entry("b", 5)]], 1)
        ]
        assert run(
            "stream_point_changes",
            ladder_fetches=[*fetches, ladder_fetch(5, [entry("a", 0)], 2)],
        ) == [
            (2, "a", 1, at(2), 10, 7, -3),
            (4, "b", 1, at(4), 1, 5, 4),
        ]

    def test_stream_champion_stats(self, run):
        upserts = [
            ("a", "Cy", True),
            ("b", "c" * 51, False),
            ("b", "Bo", True),
            ("c", None, True),
            ("b", "Cy", False),
        ]
        rows = run(
            "stream_champion_stats",
            participant_stats=[fact(1, "a", champion_name="Bo")],
            participant_batches=[
                make_batch_row(n, 1, puuid, champion_name=champion, win=win)
                for n, (puuid, champion, win) in enumerate(upserts)
            ],
        )
        assert rows == [(None, 0, 1, None), ("Bo", 2, 1, 50)]
