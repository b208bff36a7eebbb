"""Tests that compare approximate aggregations with exact results."""

import math

import numpy as np
import pytest

from ladderworks.plans.estimates.samples import sampled_champion_stats
from ladderworks.plans.estimates.sketches import (
    approx_active_players,
    approx_busiest_players,
    approx_counter_quantiles,
    approx_players_per_champion,
    extend_player_sketches,
    build_player_sketches,
)
from ladderworks.sources.inputs import read_table
from ladderworks.statements import load_statement
from tests.support import fact, run_sql, collect_tuples

PLAYERS_PER_CHAMPION_SQL = "SELECT champion_name, count(*), count(DISTINCT puuid) FROM participant_stats GROUP BY ALL"


@pytest.fixture(params=["large_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_close_counts(
    estimated: list[tuple], exact: list[tuple], num_exact_cols: int
) -> None:
    for actual, expected in zip(estimated, exact, strict=True):
        assert actual[:num_exact_cols] == expected[:num_exact_cols]
        assert actual[num_exact_cols:] == pytest.approx(
            expected[num_exact_cols:], rel=0.03, abs=1
        )


def test_approx_players_per_champion_is_within_tolerance(spark, folder):
    exact = collect_tuples(run_sql(folder, PLAYERS_PER_CHAMPION_SQL))
    assert_close_counts(
        collect_tuples(approx_players_per_champion(spark, folder)), exact, 2
    )


def test_sketches_support_incremental_updates(spark, sample_dir):
    facts = read_table(spark, sample_dir, "participant_stats")
    sketches = extend_player_sketches(
        build_player_sketches(facts.filter("win")), facts.filter("win IS NOT TRUE")
    )
    estimates = sketches.selectExpr(
        "champion_name", "row_count", "hll_sketch_estimate(players)"
    )
    assert_close_counts(
        collect_tuples(estimates),
        collect_tuples(run_sql(sample_dir, PLAYERS_PER_CHAMPION_SQL)),
        2,
    )


def test_approx_active_players_is_within_tolerance(spark, folder):
    exact_sql = f"""
        WITH active AS (
            SELECT DISTINCT CAST(timezone('UTC', started_at) AS DATE) AS day, puuid
            FROM ({load_statement("participant_rows")}) WHERE started_at IS NOT NULL AND puuid IS NOT NULL
        )
        SELECT d.day, count(DISTINCT puuid) FILTER (a.day = d.day), count(DISTINCT puuid) FILTER (a.day > d.day - 7),
               count(DISTINCT puuid)
        FROM (SELECT DISTINCT day FROM active) d JOIN active a ON a.day <= d.day GROUP BY d.day"""
    assert_close_counts(
        collect_tuples(approx_active_players(spark, folder)),
        collect_tuples(run_sql(folder, exact_sql)),
        1,
    )


def test_approx_counter_quantiles_are_within_rank_error(spark, folder):
    exact_sql = """
        SELECT champion_name, counter, list(value)
        FROM (UNPIVOT participant_stats ON kills, deaths, assists INTO NAME counter VALUE value)
        WHERE champion_name IS NOT NULL GROUP BY ALL"""
    for actual, (*key, values) in zip(
        collect_tuples(approx_counter_quantiles(spark, folder)),
        collect_tuples(run_sql(folder, exact_sql)),
        strict=True,
    ):
        assert actual[:3] == (*key, len(values))
        for quantile, estimate in zip((0.5, 0.9, 0.99), actual[3:]):
            assert estimate in values
            assert (
                np.less(values, estimate).sum() <= (quantile + 0.002) * len(values) + 1
            )
            assert (
                np.less_equal(values, estimate).sum()
                >= (quantile - 0.002) * len(values) - 1
            )


@pytest.fixture
def crowded_dir(data):
    """Build a dataset that far exceeds the sketch's capacity, with players on both sides of the frequency threshold."""
    rows = [fact(0, f"p{n}") for n in range(150_000)]
    rows += [
        fact(n, f"busy{plays}")
        for plays in (60, 95, 100, 205, 400, 50_000)
        for n in range(plays)
    ]
    return data(participant_stats=rows)


@pytest.mark.parametrize(
    "folder", ["large_dir", "awkward_dir", "crowded_dir"], indirect=True
)
def test_approx_busiest_players_finds_heavy_hitters(spark, folder):
    plays = dict(
        collect_tuples(
            run_sql(
                folder, "SELECT puuid, count(*) FROM participant_stats GROUP BY puuid"
            )
        )
    )
    total = sum(plays.values())
    heavy_hitters = collect_tuples(approx_busiest_players(spark, folder))
    assert {puuid for puuid, _, _ in heavy_hitters} >= {
        puuid for puuid in plays if plays[puuid] >= total / 1000
    }
    for puuid, estimate, total_rows in heavy_hitters:
        assert (
            plays[puuid] >= total / 2000
            and abs(estimate - plays[puuid]) <= total / 2000
            and total_rows == total
        )


def test_sample_is_representative(spark, large_dir):
    sampled_stats = {
        name: stats
        for name, *stats in collect_tuples(sampled_champion_stats(spark, large_dir))
    }
    for name, plays, _, rate in collect_tuples(
        run_sql(large_dir, load_statement("champion_stats"))
    ):
        if plays >= 300 or name in sampled_stats:
            sample_plays, _, play_estimate, rate_estimate = sampled_stats[name]
            assert abs(play_estimate - plays) <= 25 * math.sqrt(plays) + 20
            assert abs(rate_estimate - float(rate)) <= 300 / math.sqrt(sample_plays)


def test_sampling_selects_entire_matches(spark, data):
    rows = [
        fact(n, name, champion_name=name)
        for name in ("", "Bo")
        for n in range(-5000, 5000, 10)
    ]
    [(first,), (second,)] = collect_tuples(
        sampled_champion_stats(spark, data(participant_stats=rows)), "sample_plays"
    )
    assert 70 < first == second < 130
