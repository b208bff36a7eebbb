SELECT fetch_seq, puuid, previous_seq, (epoch_us(fetched_at) - epoch_us(previous_at)) // 1000000 AS seconds_between,
       CAST(len(refs) - len(list_intersect(refs, previous_refs)) AS INTEGER) AS new_refs,
       len(body) >= 10 AND new_refs = len(refs) AS possible_gap
FROM (
    SELECT *, lag(fetch_seq) OVER polls AS previous_seq, lag(fetched_at) OVER polls AS previous_at,
           lag(refs) OVER polls AS previous_refs
    FROM (SELECT *, list_distinct(body[:10]) AS refs FROM (SELECT DISTINCT * FROM history_fetches))
    WHERE body IS NOT NULL
    WINDOW polls AS (PARTITION BY puuid ORDER BY fetched_at, fetch_seq)
)
WHERE previous_seq IS NOT NULL
