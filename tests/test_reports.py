"""Test the reports on small inputs with hand-computed expected results."""

from decimal import Decimal

import pytest

from ladderworks.functions.rates import format_percent
from ladderworks.plans.champions.breakdowns import build_tier_list
from ladderworks.plans.champions.lineups import compute_matchups
from ladderworks.plans.champions.report import (
    build_champion_report,
    build_collated_report,
)
from ladderworks.plans.crawl.worklists import find_poll_gaps
from ladderworks.plans.ladders.history import (
    join_standings_as_of_start,
    build_rank_history,
)
from ladderworks.plans.ladders.standings import compute_overall_ranking
from ladderworks.plans.loads.batches import build_change_log
from ladderworks.plans.players.profiles import build_name_history, compute_rolling_form
from ladderworks.plans.players.social import find_frequent_teammates
from tests.support import (
    at,
    make_batch_row,
    fact,
    make_fetch,
    frame,
    make_full_match,
    ladder_fetch,
    make_match_fetch,
    epoch_millis,
    collect_tuples,
)


@pytest.fixture
def facts(spark):
    return lambda rows: frame(spark, "participant_stats", rows)


@pytest.fixture
def ladders(spark):
    """Return a factory that builds ladder fetches from (sequence number, ladder ID, points by player) tuples."""

    def build(*responses):
        records = [
            ladder_fetch(
                seq,
                [{"puuid": puuid, "leaguePoints": lp} for puuid, lp in points.items()],
                ladder_id,
            )
            for seq, ladder_id, points in responses
        ]
        return frame(spark, "ladder_fetches", records)

    return build


def test_play_count_includes_null_outcomes_and_excludes_null_champions(facts):
    outcomes = {
        "A": [True, True, False],
        "B": [True, None],
        "C": [None],
        "D": [True] + [False] * 31,
        None: [True],
    }
    rows = [
        fact(1, f"{c}{n}", champion_name=c, win=win)
        for c in outcomes
        for n, win in enumerate(outcomes[c])
    ]
    assert collect_tuples(
        build_champion_report(facts(rows)).withColumn(
            "label", format_percent("win_rate")
        )
    ) == [
        (None, 0, 1, None, None),
        ("A", 3, 2, Decimal("66.6667"), "66.67%"),
        ("B", 2, 1, Decimal("50"), "50.00%"),
        ("C", 1, 0, Decimal("0"), "0.00%"),
        ("D", 32, 1, Decimal("3.125"), "3.13%"),
    ]


def test_collation_ignores_case_and_accents_but_not_spaces(facts):
    names = ["Zoe", "Zoe", "ZOE", "Zoé", "Zoé", "Zoe ", "", None]
    report_df = build_collated_report(
        facts([fact(n, "a", champion_name=name) for n, name in enumerate(names)])
    )
    assert collect_tuples(
        report_df, "first_spelling", "champion_name", "spelling_count", "play_count"
    ) == [
        (None, None, 0, 0),
        ("", "", 1, 1),
        ("ZOE", "Zoe", 4, 5),
        ("Zoe ", "Zoe ", 1, 1),
    ]


def test_tier_list_ranks_by_win_rate_lower_bound(facts):
    rows = [fact(n, "a", champion_name="Steady", win=n < 55) for n in range(100)]
    rows += [
        fact(1, "b", champion_name="Lucky", win=True),
        fact(1, "c", champion_name="Lost", win=False),
    ]
    assert collect_tuples(
        build_tier_list(facts(rows)),
        "list_position",
        "champion_name",
        "tier",
        "rate_low",
    ) == [
        (1, "Steady", 2, pytest.approx(0.4524, abs=1e-4)),
        (2, "Lucky", 4, pytest.approx(0.2065, abs=1e-4)),
        (3, "Lost", 5, 0.0),
    ]


def test_matchups_include_only_five_vs_five_matches(facts):
    picks = {"a": "Bo", "b": "Bo", "f": "Bo", "g": "Cy"}
    rows = make_full_match(1, list("abcde"), list("fghij")) + make_full_match(
        2, list("abcde"), list("fghijk")
    )
    rows += [*make_full_match(3, list("abcde"), list("fghi")), fact(3, "j")]
    report_df = compute_matchups(
        facts([row | {"champion_name": picks.get(row["puuid"])} for row in rows])
    )
    assert collect_tuples(report_df) == [
        ("Bo", "Bo", 4, 2, 50),
        ("Bo", "Cy", 2, 2, 100),
        ("Cy", "Bo", 2, 0, 0),
    ]


@pytest.mark.parametrize(
    "other_matches, pairs", [(15, [("a", "b", 5, 20, 5)]), (16, [])]
)
def test_frequent_teammates_must_share_a_quarter_of_each_players_matches(
    facts, other_matches, pairs
):
    rows = []
    for n in range(5 + other_matches):
        other_players = [f"s{n}-{slot}" for slot in range(9)]
        rows += make_full_match(
            n,
            ["a", "b" if n < 5 else other_players[0], *other_players[1:4]],
            other_players[4:],
        )
    assert (
        collect_tuples(
            find_frequent_teammates(facts(rows)),
            "puuid_a",
            "puuid_b",
            "play_count",
            "plays_a",
            "plays_b",
        )
        == pairs
    )


def test_rolling_form_is_windowed_and_streak_is_unbounded(facts):
    outcomes = [True, True, True, None, False, False, True]
    rows = [
        fact(n, "a", win=win, kills=n, deaths=None if n < 4 else 2)
        for n, win in enumerate(outcomes)
    ]
    assert collect_tuples(
        compute_rolling_form(facts(rows), window=2).drop("puuid")
    ) == [
        (0, 1, 1, 0.0, 1),
        (1, 2, 2, 1.0, 2),
        (2, 2, 2, 3.0, 3),
        (3, 2, 1, 5.0, 0),
        (4, 2, 0, 3.5, -1),
        (5, 2, 0, 2.25, -2),
        (6, 2, 1, 2.75, 1),
    ]


def test_reverting_to_previous_name_starts_new_run(facts):
    names = ["Ann", None, "", "Ann", "ann", "Ann"]
    history_df = build_name_history(
        facts([fact(n, "a", summoner_name=name) for n, name in enumerate(names)])
    )
    assert collect_tuples(history_df.drop("puuid")) == [
        (1, "Ann", 0, 3, 2, False),
        (2, "ann", 4, 4, 1, False),
        (3, "Ann", 5, 5, 1, True),
    ]


def test_overall_ranking_uses_best_entry_per_player(ladders):
    fetches_df = ladders(
        (1, 1, {"gone": 99}),
        (2, 1, {"z": 5, "a": 5, "b": 1}),
        (3, 2, {"c": 5, "b": 9}),
        (4, 2, {}),
    )
    assert collect_tuples(
        compute_overall_ranking(fetches_df),
        "overall_rank",
        "puuid",
        "ladder_id",
        "top_percent",
    ) == [
        (1, "b", 2, 25.0),
        (2, "z", 1, 100.0),
        (3, "a", 1, 100.0),
        (4, "c", 2, 100.0),
    ]


def test_rank_history_closes_interval_on_missing_player_but_not_empty_response(ladders):
    fetches_df = ladders(
        (1, 1, {"a": 9, "b": 5}), (2, 1, {}), (3, 1, {"a": 9}), (4, 1, {"a": 9, "b": 5})
    )
    assert collect_tuples(
        build_rank_history(fetches_df),
        "puuid",
        "from_seq",
        "to_seq",
        "valid_to",
        "snapshot_count",
    ) == [
        ("a", 1, None, None, 3),
        ("b", 1, 3, at(3), 1),
        ("b", 4, None, None, 1),
    ]


def test_as_of_join_includes_snapshot_at_match_start_and_excludes_later_ones(
    spark, ladders
):
    match_fetch = make_match_fetch(
        1, 7, [{"puuid": "a"}, {"puuid": "b"}], gameCreation=epoch_millis(20)
    )
    ladders_df = ladders(
        (10, 1, {"a": 1}), (20, 2, {"a": 2, "top": 3}), (21, 1, {"a": 4, "b": 5})
    )
    standings_df = join_standings_as_of_start(
        frame(spark, "match_fetches", [match_fetch]), ladders_df
    )
    assert collect_tuples(standings_df, "puuid", "ladder_id", "lp", "ladder_rank") == [
        ("a", 2, 2, 2),
        ("b", None, None, None),
    ]


def test_poll_gap_requires_full_window_of_new_matches(spark):
    bodies = [["M2", "M1"], None, ["M3", "M2"], ["M5", "M4", "M3"], ["M9"]]
    fetches_df = frame(
        spark,
        "history_fetches",
        [make_fetch(seq, body, puuid="a") for seq, body in enumerate(bodies)],
    )
    assert collect_tuples(find_poll_gaps(fetches_df, window=2).drop("puuid")) == [
        (2, 0, 120, 1, False),
        (3, 2, 60, 2, True),
        (4, 3, 60, 1, False),
    ]


def test_change_log_records_update_and_its_reversal(spark, facts):
    batch_rows = [
        make_batch_row(seq, 1, "a", kills=kills)
        for seq, kills in enumerate([3, None, 3])
    ] + [make_batch_row(9, 2, "a")]
    change_log_df = build_change_log(
        frame(spark, "participant_batches", batch_rows), facts([fact(1, "a", kills=3)])
    )
    assert collect_tuples(change_log_df, "row_seq", "action", "old_kills", "kills") == [
        (1, "update", 3, None),
        (2, "update", None, 3),
        (9, "insert", None, None),
    ]
