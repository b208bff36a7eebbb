SELECT puuid, arg_max(summoner_name, match_id) FILTER (summoner_name IS NOT NULL) AS summoner_name, best_rank,
       count(*) AS play_count, count(*) FILTER (win) AS win_count, {{win_rate}} AS win_rate,
       CAST(coalesce(sum(kills), 0) AS BIGINT) AS total_kills,
       CAST(coalesce(sum(deaths), 0) AS BIGINT) AS total_deaths,
       CAST(coalesce(sum(assists), 0) AS BIGINT) AS total_assists,
       (total_kills + total_assists) / greatest(total_deaths, 1) AS kda,
       count(DISTINCT champion_name) AS champion_count
FROM participant_stats LEFT JOIN {{best_ranks}} USING (puuid)
GROUP BY puuid, best_rank
