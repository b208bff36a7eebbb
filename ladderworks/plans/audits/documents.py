"""Data quality checks for source documents."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, expr, lit, unix_micros

from ladderworks.operators.ladders import has_leaderboard, parse_ladders, raw_entries
from ladderworks.operators.matches import (
    parse_valid_games,
    parse_matches,
    raw_participants,
)
from ladderworks.operators.records import repartition_for_parsing, dedup_records
from ladderworks.operators.skew import find_hot_keys, skew_join
from ladderworks.sources.inputs import read_table, read_tables
from ladderworks.sources.scratch import checkpoint_rows

MAX_AGE_HOURS = 48.0


def document_key_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each JSON key of ladder entries and match participants is populated, null or absent.

    A key with a recent ``first_seen_at``, or one that is suddenly absent, indicates schema drift in the source.
    """
    return profile_json_keys(
        *read_tables(spark, data_dir, "ladder_fetches", "match_fetches")
    )


def leaderboard_freshness(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: str | None = None,
    max_age_hours: float = MAX_AGE_HOURS,
) -> DataFrame:
    """Report the age of each ladder's leaderboard after a refresh.

    A refresh keeps the existing rows if no usable response arrived, so a broken or unpolled ladder looks healthy on the
    page. Age is measured at ``as_of``, an ISO timestamp (UTC unless it has an offset), or by default the latest fetch.
    """
    as_of_ts = datetime.fromisoformat(as_of) if as_of else None
    as_of_ts = as_of_ts and as_of_ts.replace(tzinfo=as_of_ts.tzinfo or UTC)
    return check_freshness(
        *read_tables(spark, data_dir, "ladder_fetches", "players"),
        as_of_ts,
        max_age_hours,
    )


def match_ref_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find games that map to multiple match refs, and refs that map to multiple games.

    The fact table identifies matches by game id alone. If two regions reuse an id, their matches are silently
    merged; this audit detects those collisions.
    """
    return find_ref_conflicts(read_table(spark, data_dir, "match_fetches"))


def profile_json_keys(ladder_records: DataFrame, match_records: DataFrame) -> DataFrame:
    """Return one row per object kind and JSON key in valid responses. Null elements count as objects with no keys."""
    ladders = parse_ladders(repartition_for_parsing(ladder_records))
    matches = parse_matches(repartition_for_parsing(match_records))
    shapes = checkpoint_rows(
        _count_object_shapes(ladders, "entry", raw_entries()).union(
            _count_object_shapes(matches, "participant", raw_participants())
        )
    )
    totals = shapes.groupBy("object_kind").agg(expr("sum(objects) AS total"))
    key_stats = (
        shapes.selectExpr("*", "inline(arrays_zip(keys, nulls)) AS (json_key, is_null)")
        .groupBy("object_kind", "json_key")
        .agg(
            expr("sum(if(is_null, 0, objects)) AS value_count"),
            expr("sum(if(is_null, objects, 0)) AS null_count"),
            expr("min(first_seen_at) AS first_seen_at"),
        )
    )
    # Safe to broadcast: totals has at most two rows, one per object kind.
    return key_stats.join(broadcast(totals), "object_kind").selectExpr(
        "object_kind",
        "json_key",
        "value_count",
        "null_count",
        "total - value_count - null_count AS absent_count",
        "first_seen_at",
    )


def check_freshness(
    records: DataFrame,
    players: DataFrame,
    as_of: datetime | None = None,
    max_age_hours: float = MAX_AGE_HOURS,
) -> DataFrame:
    """Return one row per fetched or stored ladder, with its ``age_hours`` at ``as_of``.

    ``as_of`` defaults to the latest fetch of any ladder, or the latest stored row if nothing was fetched. ``state`` is
    ``unfetched``, ``missing`` (no rows), ``stale`` (the latest response was unusable), ``overdue`` (usable, but older
    than ``max_age_hours``) or ``current``.
    """
    latest_timestamps = [
        records.agg(F.max("fetched_at")).scalar(),
        players.agg(F.max("last_updated")).scalar(),
    ]
    as_of_ts = lit(as_of) if as_of else coalesce(*latest_timestamps)
    ladders = parse_ladders(repartition_for_parsing(records))
    by_ladder = dedup_records(ladders.withColumn("usable", has_leaderboard())).groupBy(
        "ladder_id"
    )
    fetch_stats = by_ladder.agg(
        expr("count(*) AS fetch_count"),
        expr("count_if(usable) AS usable_count"),
        expr("max(fetched_at) AS last_fetched_at"),
        expr("max_by(fetched_at, if(usable, fetch_seq, NULL)) AS refreshed_at"),
        expr("max_by(usable, fetch_seq) AS is_current"),
    )
    stored = players.groupBy("ladder_id").agg(expr("max(last_updated) AS stored_at"))
    state = f"""CASE
        WHEN fetch_count IS NULL THEN 'unfetched'
        WHEN last_updated IS NULL THEN 'missing'
        WHEN is_current IS NOT TRUE THEN 'stale'
        WHEN age_hours > {max_age_hours} THEN 'overdue'
        ELSE 'current'
    END AS state"""
    joined = fetch_stats.join(stored, "ladder_id", "full").withColumn(
        "last_updated", coalesce("refreshed_at", "stored_at")
    )
    return joined.withColumn(
        "age_hours", (unix_micros(as_of_ts) - unix_micros("last_updated")) / 3.6e9
    ).selectExpr(
        "ladder_id",
        state,
        "coalesce(fetch_count, 0) AS fetch_count",
        "coalesce(usable_count, 0) AS usable_count",
        "last_updated",
        "age_hours",
    )


def find_ref_conflicts(records: DataFrame) -> DataFrame:
    """Return the (game, ref) pairs that violate a one-to-one mapping."""
    pairs = checkpoint_rows(
        parse_valid_games(records)
        .groupBy("match_id", "match_ref")
        .agg(expr("min(fetch_seq) AS first_seq"))
    )
    with_counts = pairs
    for key, count_col in (("match_id", "refs_of_game"), ("match_ref", "games_of_ref")):
        duplicates = (
            pairs.groupBy(key)
            .agg(expr(f"count(*) AS {count_col}"))
            .filter(f"{count_col} > 1")
        )
        with_counts = skew_join(
            with_counts, duplicates, [key], "left", find_hot_keys(pairs, [key])
        ).fillna({count_col: 1})
    return with_counts.filter("refs_of_game > 1 OR games_of_ref > 1").select(
        *pairs.columns, "refs_of_game", "games_of_ref"
    )


def _count_object_shapes(
    responses: DataFrame, object_kind: str, objects: Column
) -> DataFrame:
    """Count objects by shape (keys and null flags). There are few distinct shapes, so keys are exploded afterwards."""
    shape = (
        "struct(map_keys(o) AS keys, transform(map_values(o), v -> v IS NULL) AS nulls)"
    )
    per_response = (
        responses.filter("sound")
        .withColumn("objects", objects)
        .selectExpr(
            "fetch_seq", "fetched_at", f"transform(objects, o -> {shape}) AS shapes"
        )
    )
    return (
        dedup_records(per_response)
        .selectExpr("fetched_at", "inline(shapes)")
        .groupBy(lit(object_kind).alias("object_kind"), "keys", "nulls")
        .agg(expr("count(*) AS objects"), expr("min(fetched_at) AS first_seen_at"))
    )
