-- Each ladder's newest leaderboard that is not empty.
SELECT ladder_id, puuid, leaderboard_rank, league_points, division, wins, losses,
       veteran, inactive, fresh_blood, hot_streak, fetched_at AS last_updated
FROM {{ladder_places}}
WHERE reject_reason IS NULL
QUALIFY fetch_seq = max(fetch_seq) OVER (PARTITION BY ladder_id)
