SELECT ladder_id, puuid, leaderboard_rank, league_points, summoner_name,
       leaderboard_rank || '.' AS rank_label, league_points || ' LP' AS points_label
FROM players
LEFT JOIN (
    SELECT puuid, last(summoner_name ORDER BY match_id) AS summoner_name
    FROM participant_stats
    WHERE summoner_name IS NOT NULL
    GROUP BY puuid
) USING (puuid)
