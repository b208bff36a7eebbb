WITH leaderboards AS (FROM players),
refs AS (SELECT DISTINCT match_ref FROM {{seed_refs}}),
writes AS {{participant_rows}},
offered AS (SELECT fetch_seq, count(*) AS offered_rows FROM writes GROUP BY fetch_seq),
accepted AS (SELECT fetch_seq, count(*) AS accepted_rows FROM {{accepted_writes}} GROUP BY fetch_seq)
SELECT fetch_seq, match_ref,
       if(outcome IN ('failed', 'unreadable', 'mistyped'), outcome, 'sound') AS verdict,
       coalesce(offered_rows, 0)::INTEGER AS participant_rows,
       coalesce(offered_rows, 0) - coalesce(accepted_rows, 0) AS rejected_rows,
       if(match_ref IN (FROM refs), 'seeded', 'backfill') AS loaded_by
FROM {{match_documents_scan}}
LEFT JOIN offered USING (fetch_seq)
LEFT JOIN accepted USING (fetch_seq)
