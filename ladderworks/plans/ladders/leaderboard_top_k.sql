SELECT ladder_id, leaderboard_rank, puuid, league_points, reject_reason
FROM {{ladder_places}}
QUALIFY fetch_seq = max(fetch_seq) OVER (PARTITION BY ladder_id)
