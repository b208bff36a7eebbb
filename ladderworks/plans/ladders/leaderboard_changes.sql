WITH fetched AS {{newest_leaderboards}}
SELECT ladder_id, puuid, s.leaderboard_rank AS old_rank, f.leaderboard_rank AS new_rank,
       CASE WHEN old_rank IS NULL THEN 'entered' WHEN new_rank IS NULL THEN 'left'
            WHEN new_rank < old_rank THEN 'up' WHEN new_rank > old_rank THEN 'down' ELSE 'same' END AS movement,
       CAST(f.league_points AS BIGINT) - s.league_points AS points_change
FROM (FROM players WHERE ladder_id IN (SELECT ladder_id FROM fetched)) s FULL JOIN fetched f USING (ladder_id, puuid)
