SELECT f.* REPLACE (if(p.puuid IS NULL, f.lp, p.league_points) AS lp,
                    coalesce(p.leaderboard_rank, f.ladder_rank) AS ladder_rank)
FROM participant_stats f
LEFT JOIN (FROM players QUALIFY row_number() OVER (PARTITION BY puuid ORDER BY leaderboard_rank, ladder_id) = 1) p
    ON f.puuid = p.puuid
