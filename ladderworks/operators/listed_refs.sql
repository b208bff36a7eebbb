-- Every non-null element of every history; is_current marks each player's newest list.
SELECT *
FROM (
    SELECT puuid, fetch_seq, fetched_at, is_current,
           unnest(body) AS match_ref, CAST(generate_subscripts(body, 1) - 1 AS INTEGER) AS history_pos
    FROM (
        SELECT DISTINCT *, fetch_seq = max(fetch_seq) OVER (PARTITION BY puuid) AS is_current
        FROM history_fetches
        WHERE body IS NOT NULL
    )
)
WHERE match_ref IS NOT NULL
