SELECT fetch_seq, leaderboard_rank, ladder_id, puuid, reject_reason
FROM {{ladder_places}}
WHERE reject_reason IS NOT NULL
