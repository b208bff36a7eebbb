WITH leaderboards AS (FROM players),
refs AS (SELECT DISTINCT match_ref FROM {{seed_refs}}),
writes AS (FROM {{participant_rows}} WHERE match_ref IN (FROM refs)),
accepted AS {{accepted_writes}},
written_keys AS (SELECT DISTINCT match_id, puuid FROM accepted)
SELECT 'players' AS stage, count(*) AS item_count FROM players
UNION ALL SELECT 'seeds', count(*) FROM {{seeds}}
UNION ALL SELECT 'match_refs', count(*) FROM refs
UNION ALL SELECT 'documents', count(*) FROM {{sound_matches}} WHERE match_ref IN (FROM refs)
UNION ALL SELECT 'participant_rows', count(*) FROM writes
UNION ALL SELECT 'rejected_rows', count(*) - (SELECT count(*) FROM accepted) FROM writes
UNION ALL SELECT 'new_keys', count(*) FROM written_keys ANTI JOIN participant_stats USING (match_id, puuid)
UNION ALL SELECT 'known_keys', count(*) FROM written_keys SEMI JOIN participant_stats USING (match_id, puuid)
