WITH verdicts AS {{ladder_response_verdicts}},
leaderboards AS {{leaderboard_refresh}},
refs AS (SELECT DISTINCT match_ref FROM {{seed_refs}}),
responses AS (FROM {{match_documents_scan}} WHERE match_ref IN (FROM refs)),
writes AS (FROM {{participant_rows}} WHERE match_ref IN (FROM refs)),
accepted AS {{accepted_writes}}
SELECT 1::BIGINT AS run_no, step, stage, item_count::BIGINT AS item_count, NULL::BIGINT AS change
FROM (
    SELECT 'leaderboards' AS step, 'failed_fetches' AS stage, count(*) AS item_count
    FROM verdicts WHERE verdict = 'failed'
    UNION ALL SELECT 'leaderboards', 'unsound_bodies', count(*)
    FROM verdicts WHERE verdict IN ('unreadable', 'mistyped')
    UNION ALL SELECT 'leaderboards', 'leaderboards', count(*) FROM verdicts WHERE verdict = 'usable'
    UNION ALL SELECT 'leaderboards', 'rejected_entries', coalesce(sum(rejected_entries), 0) FROM verdicts
    UNION ALL SELECT 'matches', 'seeds', count(*) FROM {{seeds}}
    UNION ALL SELECT 'matches', 'match_refs', count(*) FROM refs
    UNION ALL SELECT 'matches', 'failed_fetches', count(*) FROM responses WHERE outcome = 'failed'
    UNION ALL SELECT 'matches', 'unsound_bodies', count(*) FROM responses WHERE outcome IN ('unreadable', 'mistyped')
    UNION ALL SELECT 'matches', 'documents', count(*) FROM responses WHERE outcome = 'ok' OR outcome LIKE 'no_%'
    UNION ALL SELECT 'matches', 'participant_rows', count(*) FROM writes
    UNION ALL SELECT 'matches', 'rejected_rows', count(*) - (SELECT count(*) FROM accepted) FROM writes
    UNION ALL SELECT 'matches', 'loaded_rows', count(DISTINCT (match_id, puuid)) FROM accepted
)
