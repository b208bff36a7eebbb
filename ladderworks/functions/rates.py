"""Win rates, KDA ratios and their display formatting."""

from pyspark.sql import Column
from pyspark.sql.functions import exp, expr, greatest, least, lit


def play_count_aggs() -> list[Column]:
    """Return the ``play_count`` and ``win_count`` aggregates. A null outcome counts as a play but not a win."""
    return [expr("count(*) AS play_count"), expr("count_if(win) AS win_count")]


def rollup_count_aggs() -> list[Column]:
    """Return aggregates that roll up ``play_count`` and ``win_count`` from a finer grain."""
    return [expr("sum(play_count) AS play_count"), expr("sum(win_count) AS win_count")]


def win_rate(wins: str = "win_count", plays: str = "play_count") -> Column:
    """Return the win percentage, rounded half up to four decimals, or null if there are no plays.

    Integer arithmetic keeps the rounding exact: in floating point, 23 wins out of 640 gives 3.5937 instead of 3.5938.
    """
    scaled_rate = f"({wins} * 2000000L + {plays}) DIV nullif(2 * {plays}, 0)"
    return expr(f"CAST(({scaled_rate}) * 0.0001 AS DECIMAL(7, 4)) AS win_rate")


def kda(kills: str, deaths: str, assists: str) -> Column:
    """Return (kills + assists) / deaths, treating zero deaths as one."""
    return expr(f"({kills} + {assists}) / greatest({deaths}, 1)")


def wilson_interval(wins: str, plays: str, z: float = 1.96) -> tuple[Column, Column]:
    """Return the lower and upper bounds of the Wilson score interval, as fractions."""
    centre = f"{wins} + {z * z / 2}D"
    margin = f"{z}D * sqrt({wins} / {plays} * ({plays} - {wins}) + {z * z / 4}D)"
    denominator = f"({plays} + {z * z}D)"
    return (
        expr(f"if({wins} = 0, 0D, ({centre} - {margin}) / {denominator})"),
        expr(f"if({wins} = {plays}, 1D, ({centre} + {margin}) / {denominator})"),
    )


def format_percent(rate: str) -> Column:
    """Format a 0-100 rate as a browser would: cast to double, round to two decimals and append a percent sign.

    ``format_number`` uses the double's exact value but rounds ties half to even, whereas a browser rounds them
    half up. Only multiples of 1/8 can be exact ties, so those are rounded before formatting.
    """
    value = f"CAST({rate} AS DOUBLE)"
    pre_rounded = f"if({value} * 8 = floor({value} * 8), round({value}, 2), {value})"
    return expr(f"concat(format_number({pre_rounded}, 2), '%')")


def chance(log_odds: Column) -> Column:
    """Apply the logistic function, clamping the log-odds so the probability stays strictly between 0 and 1."""
    return 1 / (1 + exp(-greatest(least(log_odds, lit(30.0)), lit(-30.0))))
