SELECT ladder_id,
       CAST(row_number() OVER (PARTITION BY ladder_id ORDER BY leaderboard_rank, puuid) AS INTEGER) AS seed_no,
       puuid, leaderboard_rank
FROM players
QUALIFY seed_no <= 20
