SELECT puuid,
       CAST(row_number() OVER (PARTITION BY puuid ORDER BY play_count DESC, win_count DESC, champion_name) AS INTEGER)
           AS pick_rank,
       champion_name, play_count, win_count, {{win_rate}} AS win_rate,
       play_count / sum(play_count) OVER (PARTITION BY puuid) AS play_share
FROM (
    SELECT puuid, champion_name, count(*) AS play_count, count(*) FILTER (win) AS win_count
    FROM participant_stats
    WHERE champion_name IS NOT NULL
    GROUP BY ALL
)
QUALIFY pick_rank <= 3
