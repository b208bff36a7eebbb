SELECT min(fetch_seq) AS first_seq, match_ref,
       CAST(row_number() OVER (PARTITION BY match_ref ORDER BY min(fetch_seq)) AS INTEGER) AS version_no,
       max(fetch_seq) AS last_seq, count(DISTINCT fetch_seq) AS fetch_count,
       CAST(timezone('UTC', arg_min(fetched_at, fetch_seq)) AS DATE) AS fetch_date,
       CAST(length(body) AS INTEGER) AS body_length
FROM match_fetches
WHERE body IS NOT NULL
GROUP BY match_ref, body
