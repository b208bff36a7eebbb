"""Test that loads and reads shuffle changed rows rather than all stored rows, even with auto-broadcast disabled."""

import pytest

from ladderworks.operators.skew import MIN_HOT_ROWS_CONF
from ladderworks.plans.loads.retention import fact_table_retention
from ladderworks.sources.ranges import ROWS_PER_RANGE, RangedTable
from ladderworks.sources.tables import TOMBSTONE_COLUMN
from ladderworks.sources.warehouse import Warehouse
from ladderworks.streaming.ingest_log import stream_ingest_log
from ladderworks.streaming.loads import incremental_match_ingest
from ladderworks.streaming.players import stream_play_sessions
from tests.support import (
    assert_matches_sql,
    make_batch_row,
    fact,
    make_match_fetch,
    epoch_millis,
    rows_shuffled,
    settings,
    get_file_row_counts,
    collect_tuples,
)

STORED_ROW_COUNT = 80_000


@pytest.fixture(autouse=True)
def large_table_settings(spark):
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            ROWS_PER_RANGE: str(STORED_ROW_COUNT // 3),
        },
    ):
        yield


@pytest.fixture
def hundreds_are_many(monkeypatch):
    """Lower the row threshold so that a few hundred rows trigger the large-write code paths."""
    for module in ("sources.tables", "sources.ranges", "plans.loads.facts"):
        monkeypatch.setattr(f"ladderworks.{module}.FEW_ROWS", 100, raising=False)


@pytest.fixture(scope="module")
def stored_facts():
    return [fact(match_id, "a", kills=0) for match_id in range(STORED_ROW_COUNT)]


def test_loading_and_reading_retained_versions_does_not_shuffle_stored_facts(
    spark, data, stored_facts, hundreds_are_many
):
    rows = [make_batch_row(seq, seq % 500 * 700, "a", kills=seq) for seq in range(900)]
    folder = data(participant_stats=stored_facts, participant_batches=rows)
    with rows_shuffled(spark) as shuffled:
        assert_matches_sql(
            fact_table_retention(spark, folder), "fact_table_retention", folder
        )
    assert shuffled[0] < STORED_ROW_COUNT / 10


def test_high_cardinality_ids_are_dictionary_encoded(spark, tmp_path):
    table = RangedTable(spark, str(tmp_path), "id")
    df = spark.range(400_000, numPartitions=1).selectExpr(
        "id", "sha2(string(hash(id) % 15000), 256) AS puuid"
    )
    with settings(spark, {ROWS_PER_RANGE: "8000000"}):
        table.replace(df)
    assert (
        sum(path.stat().st_size for path in get_file_row_counts(table)) < 400_000 * 16
    )


def test_ingest_log_stream_does_not_shuffle_stored_facts(
    spark, data, stored_facts, hundreds_are_many, tmp_path
):
    rosters = [[{"puuid": "a", "kills": seq % 3}, {"puuid": "b"}] for seq in range(300)]
    responses = [
        make_match_fetch(seq, seq % 170 * 700, participants)
        for seq, participants in enumerate(rosters)
    ]
    folder = data(participant_stats=stored_facts, match_fetches=responses)
    with rows_shuffled(spark) as shuffled:
        assert_matches_sql(
            stream_ingest_log(spark, folder, output_dir=str(tmp_path)),
            "stream_ingest_log",
            folder,
        )
    assert_matches_sql(
        Warehouse(spark, str(tmp_path)).read_facts(), "incremental_match_ingest", folder
    )
    assert shuffled[0] < STORED_ROW_COUNT / 10


def test_range_rewrite_shuffles_only_new_and_replaced_rows(
    spark, tmp_path, hundreds_are_many
):
    table = RangedTable(spark, str(tmp_path), "id", identity=["id"])
    table.replace(spark.range(10_000))
    with rows_shuffled(spark) as shuffled:
        table.append(
            spark.range(9_900, 15_000).selectExpr(
                "id", f"id < 9950 AS {TOMBSTONE_COLUMN}"
            )
        )
    assert len(table.version().folders) == 1 and shuffled[0] < 7_000
    assert collect_tuples(spark.read.parquet(*table.locations()), "id") == [
        (n,) for n in [*range(9900), *range(9950, 15_000)]
    ]


def test_hot_key_does_not_multiply_session_shuffles_for_other_players(spark, data):
    def make_response(game: int) -> dict:
        participants = [
            {"puuid": "BOT"},
            *({"puuid": f"p{game % 97}-{slot}"} for slot in range(4)),
        ]
        return make_match_fetch(
            game,
            game,
            participants,
            gameCreation=epoch_millis(game * 37 % 1000 * 20),
            gameDuration=600 + game,
        )

    folder = data(match_fetches=[*map(make_response, range(1200))])
    with settings(spark, {MIN_HOT_ROWS_CONF: "100"}), rows_shuffled(spark) as shuffled:
        assert_matches_sql(
            stream_play_sessions(spark, folder), "stream_play_sessions", folder
        )
    assert shuffled[0] < 30_000


def test_initial_match_stream_load_does_not_shuffle_imported_facts(
    spark, data, stored_facts
):
    rosters = [[{"puuid": "a", "kills": seq}, {"puuid": "b"}] for seq in range(300)]
    responses = [
        make_match_fetch(seq, seq % 170 * 700, participants)
        for seq, participants in enumerate(rosters)
    ]
    folder = data(participant_stats=stored_facts, match_fetches=responses)
    with rows_shuffled(spark) as shuffled:
        assert_matches_sql(
            incremental_match_ingest(spark, folder), "incremental_match_ingest", folder
        )
    assert shuffled[0] < STORED_ROW_COUNT / 10
