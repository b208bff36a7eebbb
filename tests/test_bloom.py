"""Tests that the Bloom filter has no false negatives, a low false positive rate and a bounded size."""

import re

import pytest

from ladderworks.operators.bloom import (
    MAX_FILTER_BYTES_CONF,
    BloomFilter,
    sparse_left_join,
)
from tests.support import settings, collect_tuples


def refs(spark, start: int, end: int):
    return spark.range(start, end).selectExpr("concat('M', id) AS match_ref")


def measure_false_positive_rate(spark, bloom_filter: BloomFilter) -> float:
    return bloom_filter.passed(refs(spark, -200_000, 0)).count() / 200_000


@pytest.mark.parametrize("key_count", [20_000, 20_000_000])
def test_filter_scales_with_key_count_and_keeps_false_positive_rate_low(
    spark, key_count
):
    bloom_filter = BloomFilter.of(refs(spark, 0, key_count))
    assert bloom_filter.bytes == 2 * key_count
    assert 0 < measure_false_positive_rate(spark, bloom_filter) < 0.002


@pytest.mark.parametrize("key_count, most", [(50_000, 0.015), (100_000, 0.2)])
def test_size_capped_filter_has_bounded_false_positives_and_no_false_negatives(
    spark, key_count, most
):
    keys_df = refs(spark, 0, key_count)
    with settings(spark, {MAX_FILTER_BYTES_CONF: "65536"}):
        bloom_filter = BloomFilter.of(keys_df)
    assert (
        bloom_filter.bytes == 65_536
        and measure_false_positive_rate(spark, bloom_filter) < most
    )
    assert (
        bloom_filter.passed(keys_df).count(),
        bloom_filter.stopped(keys_df).count(),
    ) == (key_count, 0)


def test_saturated_filter_is_not_broadcast(spark):
    df = refs(spark, 0, 9)
    bloom_filter = BloomFilter.of(df, key_count=10**9)
    assert (
        bloom_filter.bytes == 0
        and bloom_filter.passed(df) is df
        and bloom_filter.stopped(df).isEmpty()
    )


def test_empty_filter_rejects_all_rows(spark):
    bloom_filter = BloomFilter.of(refs(spark, 0, 0))
    df = refs(spark, 0, 9)
    assert (bloom_filter.passed(df).count(), bloom_filter.stopped(df).count()) == (0, 9)


def test_mismatched_key_types_raise_type_error(spark):
    with pytest.raises(TypeError):
        BloomFilter.of(spark.range(1)).passed(
            spark.range(1).selectExpr("int(id) AS id")
        )


@pytest.mark.parametrize("max_bytes", ["0", "64", "4096"])
def test_sparse_left_join_matches_regular_left_join(spark, max_bytes):
    df = spark.range(2000).selectExpr("nullif(id % 1000, 7) AS key", "id AS body")
    lookup_df = spark.range(0, 1000, 7).selectExpr(
        "nullif(id, 14) AS key", "-id AS found"
    )
    with settings(spark, {MAX_FILTER_BYTES_CONF: max_bytes}):
        assert collect_tuples(
            sparse_left_join(df, lookup_df, ["key"])
        ) == collect_tuples(df.join(lookup_df, "key", "left"))


def test_unmatched_rows_are_not_shuffled(spark, capsys):
    df = spark.range(99).selectExpr("id % 50 AS key", "id AS body")
    lookup_df = spark.range(9).selectExpr("-id AS key")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        sparse_left_join(df, lookup_df, ["key"]).explain()
    plan = capsys.readouterr().out
    assert re.search(
        r"SortMergeJoin.*hashpartitioning\(key.*LeftSemi.*hashpartitioning\(key.*LeftAnti",
        plan,
        re.S,
    )
    assert plan.count("hashpartitioning(key") == 2
