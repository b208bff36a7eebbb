from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal

from ladderworks.functions.rates import format_percent, wilson_interval, win_rate
from ladderworks.functions.times import utc_date, utc_hour
from tests.support import collect_tuples


def test_win_rates_and_labels_are_exact_up_to_700_plays(spark):
    counts_df = spark.range(1, 701).selectExpr(
        "id AS play_count", "explode(sequence(0, id)) AS win_count"
    )
    rates_table = (
        counts_df.select("*", win_rate())
        .withColumn("label", format_percent("win_rate"))
        .toArrow()
    )
    for plays, wins, rate, label in zip(*rates_table.to_pydict().values()):
        assert rate == (Decimal(100 * wins) / plays).quantize(
            Decimal("0.0001"), ROUND_HALF_UP
        )
        assert (
            label == f"{Decimal(float(rate)).quantize(Decimal('0.01'), ROUND_HALF_UP)}%"
        )


def test_win_rate_and_label_are_null_for_zero_plays(spark):
    rates_df = spark.sql("SELECT 0L AS play_count, 1L AS win_count").select(win_rate())
    assert collect_tuples(rates_df.withColumn("label", format_percent("win_rate"))) == [
        (None, None)
    ]


def test_rates_keep_precision_for_a_trillion_plays(spark):
    counts_df = spark.sql(
        "SELECT 1000000000000L AS play_count, 500000500000L AS win_count"
    )
    low, high = wilson_interval("win_count", "play_count")
    [(rate, rate_low, rate_high)] = collect_tuples(
        counts_df.select(win_rate(), low.alias("low"), high.alias("high"))
    )
    assert rate == Decimal("50.0001")
    assert 0.499999 < rate_low < 0.5000005 < rate_high < 0.500002


def test_date_and_hour_truncation_use_utc(spark):
    timestamps_df = spark.sql(
        "SELECT explode(array(TIMESTAMP '2025-03-09 00:10:00Z', TIMESTAMP '1969-12-31 23:59:59.5Z')) AS instant"
    )
    assert collect_tuples(
        timestamps_df.select(
            utc_date("instant").alias("day"), utc_hour("instant").alias("hour")
        )
    ) == [
        (date(1969, 12, 31), datetime(1969, 12, 31, 23, tzinfo=UTC)),
        (date(2025, 3, 9), datetime(2025, 3, 9, 0, tzinfo=UTC)),
    ]
