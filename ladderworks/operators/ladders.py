"""Transform ladder responses into entries, ranks and leaderboards.

Each response contains a complete ladder, so its entries are ranked within the row, without a shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    exists,
    explode,
    isnotnull,
    isnull,
    struct,
    transform,
    when,
    zeroifnull,
)

from ladderworks.functions.constraints import player_reject_reason
from ladderworks.operators.records import parse_bodies, repartition_for_parsing
from ladderworks.schemas import LEADERBOARD_SIZE, PLAYERS_SCHEMA, SEEDS_PER_LADDER

# Validated entry fields: column name, JSON key, data type, and the SQL default used when the key is missing.
_ENTRY_FIELDS = [
    ("puuid", "puuid", "STRING", "NULL"),
    ("league_points", "leaguePoints", "INT", "0"),
    ("division", "rank", "STRING", "'N/A'"),
    ("wins", "wins", "INT", "0"),
    ("losses", "losses", "INT", "0"),
    ("veteran", "veteran", "BOOLEAN", "false"),
    ("inactive", "inactive", "BOOLEAN", "false"),
    ("fresh_blood", "freshBlood", "BOOLEAN", "false"),
    ("hot_streak", "hotStreak", "BOOLEAN", "false"),
]
ENTRY_COLUMNS = [column for column, _, _, _ in _ENTRY_FIELDS]
_SOURCE_SCHEMA = ", ".join(
    f"{key}: {data_type}" for _, key, data_type, _ in _ENTRY_FIELDS
)
_TARGET_SCHEMA = ", ".join(
    f"{column}: {data_type}" for column, _, data_type, _ in _ENTRY_FIELDS
)


def parse_ladders(records: DataFrame) -> DataFrame:
    """Parse ladder responses, adding ``sound``, ``fault`` and the typed ``entries`` array."""
    parsed_df = parse_bodies(records, f"entries: ARRAY<STRUCT<{_SOURCE_SCHEMA}>>")
    entries = F.expr(f"CAST(document.entries AS ARRAY<STRUCT<{_TARGET_SCHEMA}>>)")
    return parsed_df.withColumn("entries", entries).drop("document")


def filter_nonempty_ladders(records: DataFrame) -> DataFrame:
    """Parse ladder responses and return those that are valid and have at least one entry."""
    return parse_ladders(repartition_for_parsing(records)).filter("size(entries) > 0")


def entry_values(records: DataFrame, json_key: str) -> DataFrame:
    """Return one row per entry of each valid response, with the unvalidated ``json_key`` as ``value`` (VARIANT)."""
    parsed_df = parse_bodies(
        records, f"entries: ARRAY<STRUCT<{_SOURCE_SCHEMA}, {json_key}: VARIANT>>"
    )
    return parsed_df.selectExpr(f"explode(document.entries.{json_key}) AS value")


def raw_entries() -> Column:
    """Parse the entries of a valid ``body`` as maps, which distinguish a missing key from an explicit null."""
    return F.expr("from_json(body, 'entries ARRAY<MAP<STRING, STRING>>').entries")


def with_defaults(ladders_df: DataFrame) -> DataFrame:
    """Apply defaults for keys missing from ``entries``. Explicit nulls are preserved, but null points become 0."""
    field_exprs = {
        column: f"coalesce(entry.{column}, if(map_contains_key(sent, '{key}'), NULL, {default}))"
        for column, key, _, default in _ENTRY_FIELDS
    }
    field_exprs["league_points"] = "coalesce(entry.league_points, 0)"
    fields_sql = ", ".join(
        f"{expr} AS {column}" for column, expr in field_exprs.items()
    )
    return (
        ladders_df.withColumn("raw_entries", raw_entries())
        .withColumn(
            "entries",
            F.expr(
                f"zip_with(entries, raw_entries, (entry, sent) -> struct({fields_sql}))"
            ),
        )
        .drop("raw_entries")
    )


def ranked_entries(top_n: int | None = None) -> Column:
    """Sort ``entries`` by points descending, breaking ties by array position. Limit to ``top_n`` if given."""
    # Pack points and position into one bigint, which sorts several times faster than a struct.
    sort_keys_sql = "sort_array(transform(entries, (e, i) -> shiftleft(bigint(~coalesce(e.league_points, 0)), 32) + i))"
    if top_n is not None:
        sort_keys_sql = f"slice({sort_keys_sql}, 1, {top_n})"
    return F.expr(
        f"transform({sort_keys_sql}, place -> entries[int(place & {2**32 - 1})])"
    )


def player_points(entries: Column | str = "entries") -> Column:
    """Project each entry to ``puuid`` and ``league_points``, defaulting null points to 0."""
    return transform(
        entries,
        lambda e: struct(
            e["puuid"].alias("puuid"),
            zeroifnull(e["league_points"]).alias("league_points"),
        ),
    )


def _storable_ids(entries: Column | str) -> Column:
    """Map each entry to its player id, or to null if the entry fails validation."""
    return transform(
        entries,
        lambda e: when(
            isnull(player_reject_reason(e["puuid"], e["division"])), e["puuid"]
        ),
    )


def holders(top_n: int = LEADERBOARD_SIZE) -> Column:
    """Return the player id at each rank of a response's leaderboard, or null where the entry is rejected."""

    def nullify_duplicates(ids: Column) -> Column:
        return transform(
            ids, lambda puuid, i: when(array_position(ids, puuid) == i + 1, puuid)
        )

    return transform(array(_storable_ids(ranked_entries(top_n))), nullify_duplicates)[0]


def has_leaderboard(top_n: int = LEADERBOARD_SIZE) -> Column:
    """Return whether at least one of a response's ``top_n`` entries passes validation."""
    return exists(_storable_ids(ranked_entries(top_n)), isnotnull)


def explode_ranked_entries(
    ladders_df: DataFrame, top_n: int = LEADERBOARD_SIZE, keep_empty: bool = False
) -> DataFrame:
    """Explode each response's ``top_n`` entries into rows with ``leaderboard_rank`` and ``reject_reason``.

    Ranks are assigned before validation, so a rejected entry leaves a gap in the ranking. A duplicated player
    keeps the better rank. With ``keep_empty``, a response with no entries produces a single row
    with a null rank.
    """
    passthrough_cols = [
        name for name in ladders_df.columns if name not in ("body", "entries")
    ]
    explode_func = "posexplode_outer" if keep_empty else "posexplode"
    ranked_df = (
        ladders_df.select(
            *passthrough_cols, explode(array(ranked_entries(top_n))).alias("top")
        )
        .withColumn("storable_ids", _storable_ids("top"))
        .selectExpr(
            *passthrough_cols, "storable_ids", f"{explode_func}(top) AS (place, entry)"
        )
        .selectExpr(
            *passthrough_cols,
            "storable_ids",
            "place + 1 AS leaderboard_rank",
            "entry.*",
        )
    )
    duplicate_reason = F.expr(
        "if(array_position(storable_ids, puuid) < leaderboard_rank, 'repeated_player', NULL)"
    )
    reason = coalesce(
        player_reject_reason(col("puuid"), col("division")), duplicate_reason
    )
    return ranked_df.withColumn(
        "reject_reason", when(isnotnull("leaderboard_rank"), reason)
    ).drop("storable_ids")


def leaderboard_rows(ladders_df: DataFrame, top_n: int = LEADERBOARD_SIZE) -> DataFrame:
    """Return each response's ``players`` rows with its ``fetch_seq``. The fetch time is used as the load time."""
    valid_df = explode_ranked_entries(with_defaults(ladders_df), top_n).filter(
        "reject_reason IS NULL"
    )
    return valid_df.withColumnRenamed("fetched_at", "last_updated").select(
        *PLAYERS_SCHEMA.names, "fetch_seq"
    )


def seed_rows(players_df: DataFrame, per_ladder: int = SEEDS_PER_LADDER) -> DataFrame:
    """Return the top ``per_ladder`` stored rows of each ladder, numbered by ``seed_no``.

    Ranks have gaps, so returned ranks can exceed ``per_ladder``. Spark also applies the limit before the shuffle.
    """
    seed_no = F.expr(
        "row_number() OVER (PARTITION BY ladder_id ORDER BY leaderboard_rank, puuid)"
    )
    return players_df.withColumn("seed_no", seed_no).filter(f"seed_no <= {per_ladder}")


def seeds(players_df: DataFrame, per_ladder: int = SEEDS_PER_LADDER) -> DataFrame:
    """Return the distinct ``puuid`` values of the seed players, whose matches are collected."""
    return seed_rows(players_df, per_ladder).select("puuid").distinct()


def best_ranks(players_df: DataFrame) -> DataFrame:
    """Return each listed player's ``best_rank`` across all ladders."""
    return players_df.groupBy("puuid").agg(F.min("leaderboard_rank").alias("best_rank"))


def standing() -> Column:
    """Classify ``best_rank`` as ``top_20``, ``listed`` or ``unlisted`` (null, for players not on any ladder)."""
    return F.expr(
        "CASE WHEN best_rank <= 20 THEN 'top_20' WHEN best_rank > 20 THEN 'listed' ELSE 'unlisted' END"
    )
