WITH leaderboards AS (FROM players)
SELECT fetch_seq, match_ref, match_id, started_at, duration_seconds, game_version, queue_id,
       CAST(len(items) AS INTEGER) AS participant_count
FROM {{sound_matches}}
WHERE match_ref IN (SELECT match_ref FROM {{seed_refs}})
