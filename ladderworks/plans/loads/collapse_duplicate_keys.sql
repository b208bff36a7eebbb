SELECT match_id, puuid,
       first(summoner_name ORDER BY row_seq) AS summoner_name, first(champion_name ORDER BY row_seq) AS champion_name,
       first(win ORDER BY row_seq) AS win, last(kills ORDER BY row_seq) AS kills,
       last(deaths ORDER BY row_seq) AS deaths, last(assists ORDER BY row_seq) AS assists,
       count(DISTINCT row_seq) AS write_count
FROM participant_batches
WHERE match_id IS NOT NULL AND puuid IS NOT NULL
GROUP BY match_id, puuid
