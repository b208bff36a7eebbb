SELECT *, play_count / sum(play_count) OVER (PARTITION BY play_date) AS pick_share,
       CAST(sum(play_count) OVER week AS BIGINT) AS plays_7d,
       100 * sum(win_count) OVER week / sum(play_count) OVER week AS win_rate_7d
FROM (
    SELECT champion_name, CAST(timezone('UTC', started_at) AS DATE) AS play_date,
           count(*) AS play_count, count(*) FILTER (win) AS win_count
    FROM {{participant_rows}}
    WHERE is_first AND champion_name IS NOT NULL AND started_at IS NOT NULL
    GROUP BY ALL
)
WINDOW week AS (PARTITION BY champion_name ORDER BY play_date RANGE INTERVAL 6 DAYS PRECEDING)
