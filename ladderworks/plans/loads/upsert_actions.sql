WITH writes AS {{batch_writes}}
SELECT match_id, puuid,
       CASE WHEN s.match_id IS NULL THEN 'insert'
            WHEN w.match_id IS NULL THEN 'untouched'
            WHEN (s.kills, s.deaths, s.assists) IS DISTINCT FROM (w.kills, w.deaths, w.assists) THEN 'update'
            ELSE 'unchanged' END AS action,
       s.kills AS old_kills, s.deaths AS old_deaths, s.assists AS old_assists,
       if(w.match_id IS NULL, s.kills, w.kills) AS kills,
       if(w.match_id IS NULL, s.deaths, w.deaths) AS deaths,
       if(w.match_id IS NULL, s.assists, w.assists) AS assists
FROM participant_stats s FULL JOIN {{net_writes}} w USING (match_id, puuid)
