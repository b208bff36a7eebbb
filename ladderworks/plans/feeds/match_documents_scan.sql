SELECT DISTINCT f.fetch_seq, f.match_ref,
       CASE WHEN body IS NULL THEN 'failed'
            WHEN NOT json_valid(body) THEN 'unreadable'
            WHEN json_type(body) <> 'OBJECT' THEN 'unreadable'
            WHEN doc IS NULL THEN 'mistyped'
            WHEN coalesce(len(json_keys(doc, '$.info')), 0) = 0 THEN 'no_info'
            WHEN len(items) = 0 THEN 'no_participants'
            ELSE 'ok' END AS outcome,
       match_id,
       CASE WHEN outcome IN ('ok', 'no_participants') THEN CAST(len(items) AS INTEGER) END AS participant_count
FROM match_fetches f LEFT JOIN {{sound_matches}} USING (fetch_seq)
