"""Tests for batch lookups of players and their matches."""

import pytest

from ladderworks.operators.lookup import MAX_PUSHED_KEYS_CONF, filter_by_keys
from ladderworks.plans.players.watchlist import watchlist_matches
from ladderworks.sources.warehouse import Warehouse
from tests.support import assert_matches_sql, fact, settings, collect_tuples


def count_scanned_rows(df) -> int:
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def test_watchlist_returns_recent_matches_with_team_stats(spark, data, tmp_path):
    facts = [
        fact(0, "a", win=True),
        fact(1, "a", win=True, kills=2, assists=1),
        fact(1, "b", win=True, kills=4),
        fact(1, "c", win=False, kills=5),
        fact(1, "d", kills=9),
        fact(2, "a", win=False),
        fact(3, "a", kills=1),
    ]
    watchlist_path = tmp_path / "watchlist.txt"
    watchlist_path.write_text("a\na\nnobody\n")
    matches_df = watchlist_matches(
        spark,
        data(participant_stats=facts),
        watchlist_path=str(watchlist_path),
        count=3,
    )
    assert collect_tuples(
        matches_df,
        "recency",
        "match_id",
        "team_size",
        "team_kills",
        "opponent_kills",
        "kill_participation",
    ) == [
        (1, 3, None, None, None, None),
        (2, 2, 1, 0, 0, None),
        (3, 1, 2, 6, 5, 0.5),
    ]


def test_results_are_unchanged_when_keys_exceed_pushdown_limit(
    spark, awkward_dir, small_keys_are_hot
):
    with settings(spark, {MAX_PUSHED_KEYS_CONF: "1"}):
        assert_matches_sql(
            watchlist_matches(spark, awkward_dir), "watchlist_matches", awkward_dir
        )


@pytest.mark.parametrize(
    ("column", "spread_by", "hits"),
    [("puuid", "match_id", 12), ("match_id", "puuid", 120)],
)
def test_sparse_key_lookup_prunes_row_groups(spark, tmp_path, column, spread_by, hits):
    facts = Warehouse(spark, str(tmp_path)).facts
    source_df = spark.range(120_000).selectExpr(
        "id", "id DIV 10 AS match_id", "sha2(string(id), 256) AS puuid"
    )
    with settings(spark, {"parquet.block.size": "80000"}):
        facts.replace(
            facts.read().unionByName(source_df.drop("id"), allowMissingColumns=True)
        )
    matched_df = filter_by_keys(
        facts.read(), source_df.filter("id % 10000 = 0").select(column), spread_by
    )
    assert len(matched_df.collect()) == hits
    assert count_scanned_rows(matched_df) < 30_000
