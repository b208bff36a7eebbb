"""Tests for warehouse exports: sorted reports, JSON files and the serving database."""

import json
import uuid
from pathlib import Path

import pytest

from ladderworks.plans.champions.report import (
    champion_report_export,
    champion_stats,
    landed_champion_report,
)
from ladderworks.plans.players.profiles import player_lookup
from ladderworks.sources.inputs import read_table
from ladderworks.sources.warehouse import Warehouse
from tests.support import fact, frame, collect_tuples


def read_export(spark, root: Path, name: str) -> list[dict]:
    [folder] = Warehouse(spark, str(root)).table(f"exports/{name}").locations()
    return [
        json.loads(line)
        for path in sorted(Path(folder).glob("*.json"))
        for line in path.read_bytes().splitlines()
    ]


@pytest.mark.parametrize("report", [champion_stats, landed_champion_report])
def test_champion_report_is_sorted_by_play_count_descending(spark, sample_dir, report):
    play_counts = [row.play_count for row in report(spark, sample_dir).collect()]
    assert play_counts == sorted(play_counts, reverse=True)


def test_champion_export_uses_client_keys_and_overwrites_previous_export(
    spark, sample_dir, awkward_dir, tmp_path
):
    champion_report_export(spark, sample_dir, output_dir=str(tmp_path))
    exported_df = champion_report_export(spark, awkward_dir, output_dir=str(tmp_path))

    report_df = champion_stats(spark, awkward_dir)
    assert collect_tuples(exported_df.drop("json_text")) == collect_tuples(report_df)
    expected_records = [
        {
            "championName": name,
            "playCount": plays,
            "winCount": wins,
            "winRate": None if rate is None else float(rate),
        }
        for name, plays, wins, rate in report_df.collect()
    ]
    assert read_export(spark, tmp_path, "champion_stats") == expected_records
    assert all(
        json.loads(row.json_text)["championName"] == row.champion_name
        for row in exported_df.collect()
    )


def test_player_lookup_filters_by_puuid(spark, data):
    rows = [
        fact(1, "it's", summoner_name="Old"),
        fact(2, "it's", summoner_name=""),
        fact(3, "it's"),
        fact(4, "b"),
    ]
    result_df = player_lookup(spark, data(participant_stats=rows), puuid="it's")
    assert collect_tuples(result_df, "recency", "match_id", "current_name") == [
        (1, 3, ""),
        (2, 2, ""),
        (3, 1, ""),
    ]
