-- Per key of "writes", the kept columns of its first accepted write and the counters of its last.
SELECT match_id, puuid,
       first(summoner_name ORDER BY write_order) AS summoner_name,
       first(champion_name ORDER BY write_order) AS champion_name,
       first(win ORDER BY write_order) AS win,
       last(kills ORDER BY write_order) AS kills,
       last(deaths ORDER BY write_order) AS deaths,
       last(assists ORDER BY write_order) AS assists,
       CAST(NULL AS INTEGER) AS lp, CAST(NULL AS INTEGER) AS ladder_rank
FROM {{accepted_writes}}
GROUP BY match_id, puuid
