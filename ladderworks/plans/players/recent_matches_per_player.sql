SELECT puuid, CAST(row_number() OVER (PARTITION BY puuid ORDER BY match_id DESC) AS INTEGER) AS recency,
       match_id, champion_name, win, kills, deaths, assists
FROM participant_stats
QUALIFY recency <= 20
