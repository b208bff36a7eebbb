SELECT champion_name, count(*) AS play_count,
       avg(kills) AS avg_kills, avg(deaths) AS avg_deaths, avg(assists) AS avg_assists,
       (sum(kills) + sum(assists)) / greatest(sum(deaths), 1) AS kda,
       sum(kills) / nullif(sum(team_kills), 0) AS kill_share
FROM (
    SELECT *, sum(kills) OVER (PARTITION BY match_id, win) AS team_kills
    FROM participant_stats
    WHERE win IS NOT NULL AND kills IS NOT NULL AND deaths IS NOT NULL AND assists IS NOT NULL
)
WHERE champion_name IS NOT NULL
GROUP BY champion_name
