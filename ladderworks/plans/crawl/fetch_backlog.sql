SELECT match_ref, first_listed_at, best_rank, count(DISTINCT fetch_seq) AS attempt_count,
       last(http_status ORDER BY fetch_seq) AS last_status
FROM (
    SELECT match_ref, min(fetched_at) AS first_listed_at, min(best_rank) AS best_rank
    FROM {{listed_refs}} LEFT JOIN {{best_ranks}} USING (puuid)
    GROUP BY match_ref
)
LEFT JOIN match_fetches USING (match_ref)
WHERE match_ref NOT IN (SELECT match_ref FROM {{sound_matches}} WHERE len(items) > 0)
GROUP BY match_ref, first_listed_at, best_rank
