-- The first 20 players of each ladder in the relation "leaderboards", which the enclosing statement defines.
SELECT DISTINCT puuid
FROM leaderboards
QUALIFY row_number() OVER (PARTITION BY ladder_id ORDER BY leaderboard_rank, puuid) <= 20
