WITH findings AS (
    SELECT fetch_seq, max(leaderboard_rank) FILTER (reject_reason IS NULL) AS last_rank,
           count(reject_reason) AS rejected_entries
    FROM {{ladder_places}}
    GROUP BY fetch_seq
)
SELECT fetch_seq, ladder_id,
       CASE WHEN last_rank IS NOT NULL THEN 'usable'
            WHEN rejected_entries > 0 THEN 'all_rejected'
            WHEN fetch_seq IN (SELECT fetch_seq FROM {{sound_ladders}}) THEN 'empty'
            WHEN body IS NULL THEN 'failed'
            WHEN json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT' THEN 'mistyped'
            ELSE 'unreadable'
       END AS verdict,
       last_rank, coalesce(rejected_entries, 0) AS rejected_entries
FROM (SELECT DISTINCT * FROM ladder_fetches) LEFT JOIN findings USING (fetch_seq)
