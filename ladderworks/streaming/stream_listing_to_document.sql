SELECT match_ref, listed_at, document_at, (epoch_us(document_at) - epoch_us(listed_at)) / 1000000 AS wait_seconds
FROM (SELECT match_ref, min(fetched_at) AS listed_at FROM {{listed_refs}} GROUP BY match_ref)
LEFT JOIN (
    SELECT match_ref, min(fetched_at) AS document_at FROM match_fetches WHERE body IS NOT NULL GROUP BY match_ref
) USING (match_ref)
