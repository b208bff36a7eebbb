"""Test the physical plan properties that the jobs rely on for performance at scale."""

import re

import pytest

from ladderworks.jobs import discover_jobs
from ladderworks.operators.intake import sift
from ladderworks.operators.matches import filter_by_refs
from ladderworks.plans.loads.leaderboards import assess, build_pending_leaderboards
from ladderworks.sources.inputs import read_table
from ladderworks.sources.ranges import Extent
from tests.support import settings

JOBS = discover_jobs()
NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df) -> str:
        with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            df.explain()
        return capsys.readouterr().out

    return explain


def test_champion_report_prunes_columns_and_aggregates_before_shuffle(
    spark, sample_dir, plan_of
):
    plan = plan_of(JOBS["champion_stats"](spark, sample_dir))
    assert "ReadSchema: struct<champion_name:string,win:boolean>" in plan
    assert plan.index("Exchange hashpartitioning") < plan.index("partial_count")


def test_player_lookup_pushes_down_puuid_filter(spark, sample_dir, plan_of):
    assert "EqualTo(puuid,someone)" in plan_of(
        JOBS["player_lookup"](spark, sample_dir, puuid="someone")
    )


@pytest.mark.parametrize(
    "name",
    [
        "flatten_participants",
        "champion_daily_trend",
        "ladder_cutoff_daily",
        "leaderboard_top_k",
    ],
)
def test_report_parses_each_body_once(spark, sample_dir, plan_of, name):
    assert plan_of(JOBS[name](spark, sample_dir)).count("from_json(") == 1


@pytest.mark.parametrize(
    "step, feed, key",
    [(sift, "match_fetches", "gameId"), (assess, "ladder_fetches", "hotStreak")],
)
def test_load_scans_and_parses_each_valid_body_once(
    spark, sample_dir, plan_of, step, feed, key
):
    plan = plan_of(step(read_table(spark, sample_dir, feed)))
    assert plan.count("FileScan") == plan.count(f"StructField({key},") == 1


@pytest.mark.parametrize(
    "name", ["seed_players", "recent_matches_per_player", "champion_matchups"]
)
def test_window_group_limits_apply_before_shuffle(spark, sample_dir, plan_of, name):
    assert re.search(
        r"WindowGroupLimit .* Partial", plan_of(JOBS[name](spark, sample_dir))
    )


@pytest.mark.parametrize("name", ["player_form", "player_name_history"])
def test_chained_windows_share_one_shuffle(spark, sample_dir, plan_of, name):
    assert plan_of(JOBS[name](spark, sample_dir)).count("Exchange") == 1


def test_hot_key_windows_partition_by_slice_with_single_scan(
    spark, awkward_dir, small_keys_are_hot, plan_of
):
    plan = plan_of(JOBS["player_form"](spark, awkward_dir))
    partition_cols = re.findall(r"windowspecdefinition\(puuid#\d+, (\w+)#", plan)
    assert set(partition_cols) == {"_slice"} and plan.count("FileScan") == 1


def test_filter_by_refs_scans_once_and_filters_before_shuffle(
    spark, awkward_dir, small_keys_are_hot, plan_of
):
    fetches_df = read_table(spark, awkward_dir, "match_fetches")
    refs_df = spark.range(9).selectExpr("string(id) match_ref")
    with settings(spark, NO_BROADCASTS):
        plan = plan_of(filter_by_refs(fetches_df, refs_df))
    assert plan.count("FileScan") == 1
    assert re.search(
        r"hashpartitioning\(match_ref#\d+, _salt.*BroadcastHashJoin .*_word.*FileScan",
        plan,
        re.S,
    )


def test_ladder_bodies_are_not_shuffled_by_key(spark, sample_dir, capsys):
    fetches_df = read_table(spark, sample_dir, "ladder_fetches")
    pending_df = spark.range(9).toDF("fetch_seq")
    with settings(spark, NO_BROADCASTS):
        build_pending_leaderboards(fetches_df, pending_df, Extent(9, 0, 8)).explain(
            "formatted"
        )
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput .*?: (.*)\nArguments: hashpartitioning",
        capsys.readouterr().out,
    )
    assert any("leaderboard_rank#" in columns for columns in shuffle_inputs)
    assert not any(
        "body#" in columns or "entries#" in columns for columns in shuffle_inputs
    )
