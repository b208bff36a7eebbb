-- The stored facts after "writes" have been applied.
SELECT match_id, puuid,
       if(s.match_id IS NULL, w.summoner_name, s.summoner_name) AS summoner_name,
       if(s.match_id IS NULL, w.champion_name, s.champion_name) AS champion_name,
       if(s.match_id IS NULL, w.win, s.win) AS win,
       if(w.match_id IS NULL, s.kills, w.kills) AS kills,
       if(w.match_id IS NULL, s.deaths, w.deaths) AS deaths,
       if(w.match_id IS NULL, s.assists, w.assists) AS assists,
       s.lp, s.ladder_rank
FROM participant_stats s FULL JOIN {{net_writes}} w USING (match_id, puuid)
