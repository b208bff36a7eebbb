SELECT fetch_seq, participant_pos, match_ref, match_id, puuid, summoner_name, champion_name, win,
       kills, deaths, assists, 0 AS lp, 0 AS ladder_rank
FROM {{participant_rows}}
