WITH fetched AS {{newest_leaderboards}}
FROM fetched
UNION ALL
FROM players WHERE ladder_id NOT IN (SELECT ladder_id FROM fetched)
