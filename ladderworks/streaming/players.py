"""Streaming jobs that track individual players.

State is stored in tables and updated with regular DataFrame operations. Per-key streaming state would route all rows
of the hottest key through a single task.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from ladderworks.operators.bloom import likely_among
from ladderworks.operators.ladders import parse_ladders
from ladderworks.operators.matches import dedup_games
from ladderworks.operators.records import latest_per_key, repartition_for_parsing
from ladderworks.operators.skew import skew_join
from ladderworks.operators.timeline import Timeline
from ladderworks.schemas import PLAYER_KEY
from ladderworks.sources.landing import Landing
from ladderworks.sources.scratch import stage
from ladderworks.sources.tables import TOMBSTONE_COLUMN, BatchId
from ladderworks.sources.warehouse import Warehouse
from ladderworks.streaming.runner import DELIVERIES, process_available, replay_feeds

SESSION_GAP_MINUTES = 30

_LAST_POINTS_SCHEMA = (
    "ladder_id BIGINT, puuid STRING, fetch_seq BIGINT, fetched_at TIMESTAMP, points INT"
)
_SESSIONS_SCHEMA = (
    "puuid STRING, session_start TIMESTAMP, session_end TIMESTAMP, play_count BIGINT"
)
_SESSION_KEY = ["puuid", "session_start", "session_end"]

# Sessions are partitioned by start day. The few longer than a day go in a sentinel partition that sorts last.
_DAY_MICROS = 86_400_000_000
_LONG_SESSION_PARTITION = 2**62
_SESSION_DAY = f"""if(unix_micros(session_end) - unix_micros(session_start) > {_DAY_MICROS},
    {_LONG_SESSION_PARTITION}, unix_micros(session_start) DIV {_DAY_MICROS})"""


def stream_point_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    deliveries: int = DELIVERIES,
) -> DataFrame:
    """Stream ladder responses, emit an event whenever a player's points change, and return the events."""
    warehouse = replay_feeds(
        follow_point_changes,
        ["ladder_fetches"],
        spark,
        data_dir,
        output_dir,
        deliveries,
    )
    return warehouse.table("point_changes").read()


def stream_play_sessions(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    deliveries: int = DELIVERIES,
) -> DataFrame:
    """Sessionize each player's streamed matches with a maximum gap of 30 minutes and return the sessions."""
    warehouse = replay_feeds(
        follow_play_sessions, ["match_fetches"], spark, data_dir, output_dir, deliveries
    )
    return warehouse.table("play_sessions").read()


def follow_point_changes(landing: Landing, warehouse: Warehouse) -> None:
    """Append events to ``point_changes``, storing each player's latest observation per ladder in ``last_points``."""
    last_points_table = warehouse.ranged(
        "last_points", "ladder_id", _LAST_POINTS_SCHEMA, identity=PLAYER_KEY
    )

    def append_point_changes(records: DataFrame, batch: BatchId) -> None:
        observations = stage(extract_point_observations(records))
        ladder_ids = observations.select("ladder_id").distinct()
        stored_points = skew_join(
            last_points_table.near(ladder_ids), ladder_ids, ["ladder_id"], "left_semi"
        )
        events = point_changes(observations, stored_points)
        # Write the state last, so a batch retried after a failure between the two writes produces the same events.
        warehouse.ranged("point_changes", "fetch_seq", events.schema).append_staged(
            events, batch
        )
        last_points_table.append_staged(
            latest_per_key(
                stored_points.unionByName(observations), *PLAYER_KEY
            ).subtract(stored_points)
        )

    process_available(
        landing.stream("ladder_fetches"),
        warehouse,
        "point_changes",
        append_point_changes,
    )


def follow_play_sessions(
    landing: Landing, warehouse: Warehouse, gap_minutes: int = SESSION_GAP_MINUTES
) -> None:
    """Update ``play_sessions`` incrementally, tracking processed games in ``session_games``.

    Each new game starts as a single-play session. Merging these with the stored sessions also combines two sessions
    bridged by a late-arriving game. Only the days around the new games are read, and only changed sessions are written.
    """
    sessions_table = warehouse.ranged(
        "play_sessions", _SESSION_DAY, _SESSIONS_SCHEMA, identity=_SESSION_KEY
    )
    processed_games_table = warehouse.ranged(
        "session_games", "match_id", "match_id BIGINT"
    )

    def update_sessions(records: DataFrame, batch: BatchId) -> None:
        games = stage(
            dedup_games(records).select(
                "match_id", "started_at", "duration_seconds", "puuids"
            ),
            dense=True,
        )
        if processed_games_table.exists():
            games = stage(
                processed_games_table.missing(games, ["match_id"]), dense=True
            )
        plays = games.filter(
            "started_at IS NOT NULL AND duration_seconds > 0"
        ).selectExpr(
            "explode(puuids) AS puuid",
            "started_at AS session_start",
            "timestamp_micros(unix_micros(started_at) + duration_seconds * 1000000L) AS session_end",
            "1L AS play_count",
        )
        stored_sessions = sessions_table.near(
            _get_candidate_partitions(plays, gap_minutes)
        )
        if sessions_table.exists():
            stored_sessions = stage(
                likely_among(stored_sessions, plays, ["puuid"]), dense=True
            )
        # Write the games last, so a batch retried after a failure between the two writes finds the same new games.
        sessions_table.append_staged(
            compute_session_changes(stored_sessions, plays, gap_minutes), batch
        )
        processed_games_table.append(games.select("match_id"), batch)

    process_available(
        landing.stream("match_fetches"), warehouse, "play_sessions", update_sessions
    )


def extract_point_observations(records: DataFrame) -> DataFrame:
    """Return each player's first non-null ``points`` value in each ladder response."""
    entries = (
        parse_ladders(repartition_for_parsing(records))
        .selectExpr(
            "ladder_id",
            "fetch_seq",
            "fetched_at",
            "posexplode(entries) AS (entry_pos, entry)",
        )
        .filter("entry.puuid IS NOT NULL AND entry.league_points IS NOT NULL")
    )
    first_points = expr("min_by(entry.league_points, entry_pos) AS points")
    return entries.groupBy("ladder_id", "entry.puuid", "fetch_seq", "fetched_at").agg(
        first_points
    )


def point_changes(observations: DataFrame, stored_points: DataFrame) -> DataFrame:
    """Return the new observations whose points differ from the previous one, which may be in ``stored_points``.

    Observations that are not newer than the stored one are treated as redeliveries and produce no events.
    """
    combined = observations.withColumn("is_new", lit(True)).unionByName(
        stored_points.withColumn("is_new", lit(False))
    )
    timeline = Timeline.of(
        combined, PLAYER_KEY, ["is_new", "fetch_seq"], outline=combined.filter("is_new")
    )
    with_previous = timeline.max_before(old="struct(fetch_seq, points)").rows
    return with_previous.filter(
        "fetch_seq > old.fetch_seq AND points <> old.points"
    ).selectExpr(
        "fetch_seq",
        "puuid",
        "ladder_id",
        "fetched_at",
        "old.points AS old_points",
        "points AS new_points",
        "bigint(points) - old.points AS points_change",
    )


def compute_session_changes(
    stored_sessions: DataFrame, plays: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Merge each player's ``stored_sessions`` and new ``plays`` that overlap or are at most ``gap_minutes`` apart.

    Returns the sessions that are new or have gained plays, plus tombstones (``TOMBSTONE_COLUMN``) for those merged into
    others. Both inputs are read more than once, but only rows with hot player keys are shuffled more than once.
    """
    combined = stored_sessions.withColumn("is_stored", lit(True)).unionByName(
        plays.withColumn("is_stored", lit(False))
    )
    timelines = Timeline.of(
        combined, ["puuid"], ["session_start", "session_end"]
    ).apart()
    sessions_by_start = reduce(
        DataFrame.union,
        [_merge_sessions_by_start(timeline, gap_minutes) for timeline in timelines],
    )
    upsert_and_tombstone_expr = f"""inline(array(
        struct(new_end AS session_end, new_count AS play_count, false AS {TOMBSTONE_COLUMN}),
        struct(nullif(old_end, new_end) AS session_end, CAST(NULL AS BIGINT) AS play_count, true AS {TOMBSTONE_COLUMN})
    ))"""
    changed = sessions_by_start.filter("new_count IS DISTINCT FROM old_count")
    return changed.selectExpr(
        "puuid", "session_start", upsert_and_tombstone_expr
    ).filter("session_end IS NOT NULL")


def _merge_sessions_by_start(timeline: Timeline, gap_minutes: int) -> DataFrame:
    """Return the end and play count of any merged (``new_``) and stored (``old_``) session per player and start."""
    within_gap = f"unix_micros(session_start) - unix_micros(busy_until) <= {gap_minutes * 60_000_000}"
    sessionized = (
        timeline.max_before(busy_until="session_end")
        .with_columns(opened_at=f"if({within_gap}, NULL, session_start)")
        .running_max(opened_at="opened_at")
    )
    starts_expr = "explode(if(is_stored AND session_start <> opened_at, array(opened_at, session_start), array(opened_at)))"
    conditions = {
        "new": "start = opened_at",
        "old": "is_stored AND start = session_start",
    }
    end_exprs = [
        f"max(if({condition}, session_end, NULL)) AS {prefix}_end"
        for prefix, condition in conditions.items()
    ]
    count_exprs = [
        f"sum(if({condition}, play_count, NULL)) AS {prefix}_count"
        for prefix, condition in conditions.items()
    ]
    by_start = sessionized.rows.withColumn("start", expr(starts_expr)).groupBy(
        "puuid", "start"
    )
    return by_start.agg(*map(expr, end_exprs + count_exprs)).withColumnRenamed(
        "start", "session_start"
    )


def _get_candidate_partitions(plays: DataFrame, gap_minutes: int) -> DataFrame:
    """Return the partitions that may contain a session that would merge with any of the ``plays``."""
    gap_micros = gap_minutes * 60_000_000
    day_ranges = plays.selectExpr(
        f"(unix_micros(session_start) - {gap_micros + _DAY_MICROS}) DIV {_DAY_MICROS} AS first_day",
        f"(unix_micros(session_end) + {gap_micros}) DIV {_DAY_MICROS} AS last_day",
    )
    partitions_expr = f"explode(array_append(sequence(first_day, last_day), {_LONG_SESSION_PARTITION}))"
    return day_ranges.distinct().selectExpr(partitions_expr).distinct()
