"""Schemas, keys and limits for the raw feeds and warehouse tables."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _build_struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def _build_feed_schema(body_type: DataType, **request_key: DataType) -> StructType:
    """Build a raw API response schema. ``fetch_seq`` is the arrival order; a null ``body`` means the fetch failed."""
    return _build_struct(
        fetch_seq=LongType(),
        **request_key,
        fetched_at=TimestampType(),
        http_status=IntegerType(),
        body=body_type
    )


PLAYERS_SCHEMA = _build_struct(
    ladder_id=LongType(),
    puuid=StringType(),
    leaderboard_rank=IntegerType(),
    league_points=IntegerType(),
    division=StringType(),
    wins=IntegerType(),
    losses=IntegerType(),
    veteran=BooleanType(),
    inactive=BooleanType(),
    fresh_blood=BooleanType(),
    hot_streak=BooleanType(),
    last_updated=TimestampType(),
)

PARTICIPANT_STATS_SCHEMA = _build_struct(
    match_id=LongType(),
    puuid=StringType(),
    summoner_name=StringType(),
    champion_name=StringType(),
    win=BooleanType(),
    kills=IntegerType(),
    deaths=IntegerType(),
    assists=IntegerType(),
    lp=IntegerType(),
    ladder_rank=IntegerType(),
)

PARTICIPANT_BATCHES_SCHEMA = StructType(
    _build_struct(
        row_seq=LongType(), batch_id=LongType(), queued_at=TimestampType()
    ).fields
    + PARTICIPANT_STATS_SCHEMA.fields
)

SCHEMAS = {
    "ladder_fetches": _build_feed_schema(StringType(), ladder_id=LongType()),
    "history_fetches": _build_feed_schema(ArrayType(StringType()), puuid=StringType()),
    "match_fetches": _build_feed_schema(StringType(), match_ref=StringType()),
    "summoner_fetches": _build_feed_schema(
        _build_struct(puuid=StringType(), summoner_level=IntegerType()),
        summoner_id=StringType(),
    ),
    "participant_batches": PARTICIPANT_BATCHES_SCHEMA,
    "players": PLAYERS_SCHEMA,
    "participant_stats": PARTICIPANT_STATS_SCHEMA,
}

PLAYER_KEY = ["ladder_id", "puuid"]
FACT_KEY = ["match_id", "puuid"]
PRIMARY_KEYS = {"players": PLAYER_KEY, "participant_stats": FACT_KEY}

# Fact columns that are set only on insert, and those that every upsert updates.
INSERT_ONLY_COLUMNS = ["summoner_name", "champion_name", "win"]
COUNTERS = ["kills", "deaths", "assists"]

# Maximum string lengths in the warehouse tables, in code points.
MAX_LENGTHS = {"puuid": 100, "summoner_name": 100, "champion_name": 50, "division": 10}

# Default load sizes.
LEADERBOARD_SIZE = 100
SEEDS_PER_LADDER = 20
MATCHES_PER_SEED = 10
HISTORY_LENGTH = 20

TEAM_SIZE = 5
