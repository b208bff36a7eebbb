"""Transform match responses into game and participant rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, timestamp_millis, when

from ladderworks.functions.documents import variant_value_or_null
from ladderworks.operators.records import (
    earliest_per_key,
    parse_bodies,
    repartition_for_parsing,
)
from ladderworks.operators.skew import among

# Validated participant fields: column name, JSON key and data type.
_PARTICIPANT_FIELDS = [
    ("puuid", "puuid", "STRING"),
    ("summoner_name", "summonerName", "STRING"),
    ("champion_name", "championName", "STRING"),
    ("win", "win", "BOOLEAN"),
    ("kills", "kills", "INT"),
    ("deaths", "deaths", "INT"),
    ("assists", "assists", "INT"),
]
PARTICIPANT_COLUMNS = [column for column, _, _ in _PARTICIPANT_FIELDS]
_SOURCE_SCHEMA = ", ".join(
    f"{key}: {data_type}" for _, key, data_type in _PARTICIPANT_FIELDS
)
_TARGET_SCHEMA = ", ".join(
    f"{column}: {data_type}" for column, _, data_type in _PARTICIPANT_FIELDS
)

# Fields that the loads do not need are read as VARIANT, so their values can never make a body invalid.
_MATCH_SCHEMA = (
    f"info: STRUCT<gameId: BIGINT, participants: ARRAY<STRUCT<{_SOURCE_SCHEMA}>>, "
    "gameCreation: VARIANT, gameDuration: VARIANT, gameVersion: VARIANT, queueId: VARIANT>"
)


def parse_matches(records: DataFrame) -> DataFrame:
    """Parse match responses, adding ``sound``, ``fault`` and the game columns, which are null for invalid bodies.

    ``match_id`` is the game's own id and cannot be derived from the ``match_ref`` used to fetch it.
    """
    created_ms = variant_value_or_null("document.info.gameCreation", "BIGINT")
    game_cols = {
        "match_id": expr("document.info.gameId"),
        "participants": expr(
            f"CAST(document.info.participants AS ARRAY<STRUCT<{_TARGET_SCHEMA}>>)"
        ),
        "started_at": timestamp_millis(when(created_ms > 0, created_ms)),
        "duration_seconds": variant_value_or_null("document.info.gameDuration", "INT"),
        "game_version": variant_value_or_null("document.info.gameVersion", "STRING"),
        "queue_id": variant_value_or_null("document.info.queueId", "INT"),
    }
    return parse_bodies(records, _MATCH_SCHEMA).withColumns(game_cols).drop("document")


def raw_participants() -> Column:
    """Parse the participants of a valid ``body`` as maps, which distinguish a missing key from an explicit null."""
    return expr(
        "from_json(body, 'info STRUCT<participants: ARRAY<MAP<STRING, STRING>>>').info.participants"
    )


def outcome() -> Column:
    """Return ``ok`` if a parsed response has participants, otherwise its fault, ``no_info`` or ``no_participants``."""
    return expr("""CASE
            WHEN size(participants) > 0 THEN 'ok'
            WHEN NOT sound THEN fault
            WHEN size(from_json(body, 'info MAP<STRING, STRING>').info) > 0 THEN 'no_participants'
            ELSE 'no_info'
        END""")


def filter_by_refs(
    records: DataFrame, refs_df: DataFrame, ref_count: int | None = None
) -> DataFrame:
    """Filter responses to the distinct match refs in ``refs_df``, ahead of the expensive parsing step."""
    return repartition_for_parsing(
        among(records, refs_df, ["match_ref"], "fetch_seq", ref_count), source=records
    )


def parse_valid_games(records: DataFrame) -> DataFrame:
    """Parse match responses and return those with a ``match_id`` and at least one participant."""
    return parse_matches(repartition_for_parsing(records)).filter(
        "match_id IS NOT NULL AND size(participants) > 0"
    )


def dedup_games(records: DataFrame) -> DataFrame:
    """Deduplicate games by ``match_id``, keeping the earliest valid response.

    ``puuids`` and ``picks`` (champion and outcome) are extracted from the participants before the shuffle, so a query
    that selects only those columns does not shuffle the full participant array.
    """
    derived_cols = {
        "puuids": player_ids(),
        "picks": expr("arrays_zip(participants.champion_name, participants.win)"),
    }
    return earliest_per_key(
        parse_valid_games(records).withColumns(derived_cols), "match_id"
    )


def participant_rows(matches_df: DataFrame) -> DataFrame:
    """Explode parsed responses into one unvalidated row per participant."""
    passthrough_cols = ["fetch_seq", "match_ref", "match_id"]
    return matches_df.selectExpr(
        *passthrough_cols, "posexplode(participants) AS (participant_pos, participant)"
    ).select("fetch_seq", "participant_pos", "match_ref", "match_id", "participant.*")


def player_ids() -> Column:
    """Return the distinct, non-null player ids in ``participants``."""
    return expr("array_except(participants.puuid, array(NULL))")
