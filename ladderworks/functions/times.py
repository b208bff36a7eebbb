"""Timestamp truncation in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 24 * _MICROS_PER_HOUR


def _floored_micros(timestamp: str, interval_micros: int) -> str:
    return f"(unix_micros({timestamp}) - pmod(unix_micros({timestamp}), {interval_micros}))"


def utc_date(timestamp: str) -> Column:
    """Return the UTC date of a timestamp."""
    return expr(
        f"date_from_unix_date(int({_floored_micros(timestamp, _MICROS_PER_DAY)} DIV {_MICROS_PER_DAY}))"
    )


def utc_hour(timestamp: str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return expr(f"timestamp_micros({_floored_micros(timestamp, _MICROS_PER_HOUR)})")
