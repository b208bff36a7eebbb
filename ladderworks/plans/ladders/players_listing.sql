SELECT *, CAST(row_number() OVER (PARTITION BY ladder_id ORDER BY leaderboard_rank, puuid) AS INTEGER) AS list_position
FROM players
