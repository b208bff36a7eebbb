SELECT match_id, match_ref, min(fetch_seq) AS first_seq,
       count(*) OVER (PARTITION BY match_id) AS refs_of_game, count(*) OVER (PARTITION BY match_ref) AS games_of_ref
FROM {{participant_rows}}
WHERE match_id IS NOT NULL
GROUP BY match_id, match_ref
QUALIFY refs_of_game > 1 OR games_of_ref > 1
