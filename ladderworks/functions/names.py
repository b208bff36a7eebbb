"""Expressions for display names, which players can change at any time."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def latest_name() -> Column:
    """Return an aggregate for the latest non-null name by ``match_id``. Empty strings count as valid names."""
    return expr("max_by(summoner_name, if(summoner_name IS NULL, NULL, match_id))")
