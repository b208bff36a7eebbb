FROM {{leaderboard_refresh}}
