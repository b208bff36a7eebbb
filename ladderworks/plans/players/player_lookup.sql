SELECT match_id, puuid, arg_max(summoner_name, match_id) FILTER (summoner_name IS NOT NULL) OVER () AS current_name,
       row_number() OVER (ORDER BY match_id DESC) AS recency, champion_name, win, kills, deaths, assists
FROM participant_stats
WHERE puuid = (SELECT puuid FROM players ORDER BY ladder_id, leaderboard_rank, puuid LIMIT 1)
