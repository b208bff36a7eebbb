WITH plays AS (
    SELECT DISTINCT match_id, puuid, started_at, started_at + to_seconds(duration_seconds) AS ended_at
    FROM {{participant_rows}}
    WHERE is_first AND started_at IS NOT NULL AND duration_seconds > 0 AND puuid IS NOT NULL
),
marked AS (
    SELECT *, (started_at <= max(ended_at) OVER earlier + INTERVAL 30 MINUTES) IS NOT TRUE AS opens
    FROM plays
    WINDOW earlier AS (PARTITION BY puuid ORDER BY started_at, match_id
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT puuid, min(started_at) AS session_start, max(ended_at) AS session_end, count(*) AS play_count
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY puuid ORDER BY started_at, match_id) AS session_no
    FROM marked
)
GROUP BY puuid, session_no
