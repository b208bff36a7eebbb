-- Each listed player's best place on any ladder.
SELECT puuid, min(leaderboard_rank) AS best_rank FROM players GROUP BY puuid
