SELECT puuid, CAST(row_number() OVER (PARTITION BY puuid ORDER BY min(match_id)) AS INTEGER) AS name_no, summoner_name,
       min(match_id) AS first_match_id, max(match_id) AS last_match_id, count(*) AS play_count,
       max(match_id) = max(max(match_id)) OVER (PARTITION BY puuid) AS is_current
FROM (
    SELECT *, row_number() OVER (PARTITION BY puuid ORDER BY match_id)
              - row_number() OVER (PARTITION BY puuid, summoner_name ORDER BY match_id) AS island
    FROM participant_stats
    WHERE summoner_name <> ''
)
GROUP BY puuid, summoner_name, island
