SELECT *, play_count / sum(play_count) OVER (PARTITION BY standing) AS pick_share
FROM (
    SELECT CASE WHEN best_rank IS NULL THEN 'unlisted' WHEN best_rank <= 20 THEN 'top_20' ELSE 'listed' END AS standing,
           champion_name, count(*) AS play_count, count(*) FILTER (win) AS win_count, {{win_rate}} AS win_rate,
           count(DISTINCT puuid) AS player_count
    FROM participant_stats LEFT JOIN {{best_ranks}} USING (puuid)
    WHERE champion_name IS NOT NULL
    GROUP BY standing, champion_name
)
