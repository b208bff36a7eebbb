SELECT fetch_seq, entry_pos, ladder_id, puuid, league_points, division, wins, losses,
       veteran, inactive, fresh_blood, hot_streak,
       fetch_seq = max(fetch_seq) OVER (PARTITION BY ladder_id) AS is_latest
FROM {{ladder_entries}}
