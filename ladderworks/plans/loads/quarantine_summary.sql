SELECT feed, reject_reason, count(*) AS reject_count, count(DISTINCT seq) AS record_count,
       min(seq) AS first_seq, max(seq) AS last_seq
FROM (
    SELECT 'participant_batches' AS feed, reject_reason, row_seq AS seq FROM {{participant_rejects}}
    UNION ALL SELECT 'ladder_fetches', reject_reason, fetch_seq FROM {{leaderboard_rejects}}
    UNION ALL SELECT 'ladder_fetches', verdict, fetch_seq
    FROM {{ladder_response_verdicts}} WHERE verdict IN ('unreadable', 'mistyped')
    UNION ALL SELECT 'match_fetches', outcome, fetch_seq
    FROM {{match_documents_scan}} WHERE outcome IN ('unreadable', 'mistyped')
    UNION ALL SELECT 'match_fetches',
        CASE WHEN match_id IS NULL THEN 'null_match_id'
             WHEN puuid IS NULL THEN 'null_puuid'
             WHEN length(puuid) > 100 THEN 'puuid_too_long'
             WHEN length(summoner_name) > 100 THEN 'name_too_long'
             WHEN length(champion_name) > 50 THEN 'champion_too_long' END,
        fetch_seq
    FROM {{participant_rows}}
)
WHERE reject_reason IS NOT NULL
GROUP BY feed, reject_reason
