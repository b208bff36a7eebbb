"""Test that splitting hot keys redistributes work without changing results."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id

from ladderworks.operators.bloom import likely_among
from ladderworks.operators.skew import (
    MIN_HOT_ROWS_CONF,
    among,
    find_hot_keys,
    skew_join,
    prepared_join,
)
from ladderworks.operators.timeline import Timeline
from tests.support import settings, collect_tuples


def skewed(spark, num_rows: int):
    """Build a skewed DataFrame where key 0 has a third of the rows, key 1 has a sixth, and ``at`` has many ties."""
    return spark.range(num_rows).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 = 1 THEN 1 ELSE id % 97 END AS key",
        "pmod(xxhash64(id), 5) AS at",
        "string(id) AS tie",
        "nullif(pmod(xxhash64(id, 1), 4), 3) AS value",
    )


def test_find_hot_keys_detects_only_high_frequency_keys(spark):
    df = skewed(spark, 300_000)
    hot_keys = find_hot_keys(df, ["key"])
    assert collect_tuples(
        df.filter(hot_keys.contain(["key"])).select("key").distinct()
    ) == [(0,), (1,)]
    assert not find_hot_keys(df, ["tie"])
    assert not find_hot_keys(skewed(spark, 3000), ["key"])
    assert len(find_hot_keys(skewed(spark, 3000), ["key"], total_rows=3000).hashes) in (
        1,
        2,
    )


@pytest.mark.parametrize("key", [["key"], []])
def test_slices_are_smaller_than_a_shuffle_partition(spark, key):
    with settings(spark, {"spark.sql.shuffle.partitions": "20"}):
        sliced_df = Timeline.of(skewed(spark, 1_000_000), key, ["at", "tie"]).frame
    assert (
        sliced_df.groupBy(*key, "_slice").count().agg(F.max("count")).first()[0]
        < 1_000_000 / 20
    )


@pytest.mark.parametrize("key", [["key"], []])
@pytest.mark.parametrize(
    "partitions", [4, 150], ids=["long slices", "slices shorter than the lag"]
)
def test_timeline_matches_native_window_functions(spark, key, partitions):
    df = skewed(spark, 1200)
    with settings(
        spark, {"spark.sql.shuffle.partitions": str(partitions), MIN_HOT_ROWS_CONF: "4"}
    ):
        timeline = Timeline.of(df, key, ["at", "tie"])
    assert timeline.hot
    over = f"OVER ({'PARTITION BY key' if key else ''} ORDER BY at, tie"
    cases = [
        (timeline.numbered("x"), f"row_number() {over})"),
        (timeline.running_sum(x="value"), f"coalesce(sum(value) {over}), 0)"),
        (
            timeline.running_max(x="value * 1000 + tie"),
            f"max(value * 1000 + tie) {over})",
        ),
        (
            timeline.max_before(x="tie"),
            f"max(tie) {over} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)",
        ),
        (timeline.lag("x", "value"), f"lag(value) {over})"),
        (timeline.lag("x", "value", 10), f"lag(value, 10) {over})"),
        (timeline.marked_last("x"), f"lead(tie) {over}) IS NULL"),
    ]
    for actual, window_expr in cases:
        assert collect_tuples(actual.rows) == collect_tuples(
            df.selectExpr("*", f"{window_expr} AS x")
        ), window_expr


@pytest.mark.parametrize(
    "partitions",
    [4, 150],
    ids=["long slices", "slices shorter than the window and the runs"],
)
def test_rolling_sums_and_runs_span_slice_boundaries(spark, partitions):
    df = skewed(spark, 1200)

    def compute_rolling(timeline):
        return timeline.recent(
            10,
            run_of="if(at = 2, value, nullif(at DIV 2, 0))",
            x="coalesce(value, 7)",
            n="1",
        ).rows

    with settings(
        spark, {"spark.sql.shuffle.partitions": str(partitions), MIN_HOT_ROWS_CONF: "4"}
    ):
        sliced = Timeline.of(df, ["key"], ["at", "tie"])
    unsliced = Timeline.of(df, ["key"], ["at", "tie"])
    assert (
        sliced.hot
        and not unsliced.hot
        and collect_tuples(compute_rolling(sliced))
        == collect_tuples(compute_rolling(unsliced))
    )


def test_sliced_timeline_supports_special_characters_in_column_names(
    spark, small_keys_are_hot
):
    df = spark.range(300).selectExpr("id", "1 AS `a.b`", "2 AS `c``d`")
    timeline = Timeline.of(df, [], ["id"])
    assert timeline.hot and sorted(timeline.numbered("place").rows.collect()) == [
        (n, 1, 2, n + 1) for n in range(300)
    ]


def test_filtered_and_salted_semi_join_matches_native_semi_join(
    spark, small_keys_are_hot
):
    df = skewed(spark, 1200).withColumn("key", expr("nullif(key, 6)"))
    lookup_df = spark.range(0, 50, 2).toDF("key")
    assert collect_tuples(
        among(df, lookup_df, ["key"], spread_by="tie")
    ) == collect_tuples(df.join(lookup_df, "key", "left_semi"))


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    filtered_df = likely_among(spark.range(2_000_000), spark.range(1_000_000), ["id"])
    true_positives, false_positives = filtered_df.selectExpr(
        "count_if(id < 1000000)", "count_if(id >= 1000000)"
    ).first()
    assert true_positives == 1_000_000 and false_positives < 1000


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_native_join(spark, small_keys_are_hot, how):
    df = skewed(spark, 1200).withColumn("key", expr("nullif(key, 5)"))
    lookup_df = spark.range(1, 50).selectExpr("id AS key", "id * 2 AS double")
    assert collect_tuples(skew_join(df, lookup_df, ["key"], how)) == collect_tuples(
        df.join(lookup_df, ["key"], how)
    )


def test_skew_join_rejects_mismatched_key_types(spark, small_keys_are_hot):
    with pytest.raises(TypeError, match="same types"):
        skew_join(
            skewed(spark, 1200), spark.range(5).selectExpr("int(id) AS key"), ["key"]
        )


def test_prepared_join_matches_native_join_and_releases_cache(
    spark, small_keys_are_hot
):
    df = skewed(spark, 1200)
    spark.catalog.clearCache()
    with prepared_join(df, ["key"]) as join:
        for start in (0, 1):
            lookup_df = spark.range(start, 50).selectExpr(
                "id AS key", "id * 2 AS double"
            )
            assert collect_tuples(join(lookup_df)) == collect_tuples(
                df.join(lookup_df, ["key"])
            )
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_skew_join_distributes_hot_key_across_tasks(spark):
    df = skewed(spark, 300_000)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = skew_join(df, spark.range(100).toDF("key"), ["key"])
        num_tasks = (
            joined_df.select("key", spark_partition_id().alias("task"))
            .filter("key = 0")
            .distinct()
            .count()
        )
    assert num_tasks == df.rdd.getNumPartitions()


def test_timeline_preserves_order_across_many_slices(spark):
    df = spark.range(100_000).selectExpr("id", "0 AS key")
    with settings(
        spark, {"spark.sql.shuffle.partitions": "256", MIN_HOT_ROWS_CONF: "32"}
    ):
        timeline = Timeline.of(df, ["key"], ["~id"])
    assert timeline.frame.select("_slice").distinct().count() > 900
    assert timeline.numbered("place").rows.filter("place <> 100000 - id").isEmpty()
