"""Row-level constraints for stored tables. Each function returns the first violation, or null for a valid row."""

from pyspark.sql import Column
from pyspark.sql.functions import char_length, expr, isnull, when

from ladderworks.schemas import MAX_LENGTHS


def participant_reject_reason() -> Column:
    """Return the reason a row is rejected from ``participant_stats``, or null if it is valid."""
    return expr(f"""CASE
            WHEN match_id IS NULL THEN 'null_match_id'
            WHEN puuid IS NULL THEN 'null_puuid'
            WHEN char_length(puuid) > {MAX_LENGTHS["puuid"]} THEN 'puuid_too_long'
            WHEN char_length(summoner_name) > {MAX_LENGTHS["summoner_name"]} THEN 'name_too_long'
            WHEN char_length(champion_name) > {MAX_LENGTHS["champion_name"]} THEN 'champion_too_long'
        END""")


def player_reject_reason(puuid: Column, division: Column) -> Column:
    """Return the reason a ladder entry is rejected from ``players``, or null if it is valid."""
    return (
        when(isnull(puuid), "no_puuid")
        .when(char_length(puuid) > MAX_LENGTHS["puuid"], "puuid_too_long")
        .when(char_length(division) > MAX_LENGTHS["division"], "division_too_long")
    )
