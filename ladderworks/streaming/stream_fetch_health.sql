SELECT feed, timezone('UTC', date_trunc('hour', timezone('UTC', fetched_at))) AS hour_start, count(*) AS fetch_count,
       count(*) FILTER (failed) AS failed_count, count(*) FILTER (http_status = 429) AS throttled_count,
       count(*) FILTER (http_status IS NULL) AS unanswered_count, failed_count / fetch_count AS failure_share
FROM (
    SELECT 'ladder' AS feed, fetch_seq, fetched_at, http_status, body IS NULL AS failed FROM ladder_fetches
    UNION SELECT 'history', fetch_seq, fetched_at, http_status, body IS NULL FROM history_fetches
    UNION SELECT 'match', fetch_seq, fetched_at, http_status, body IS NULL FROM match_fetches
    UNION SELECT 'summoner', fetch_seq, fetched_at, http_status, body IS NULL FROM summoner_fetches
)
GROUP BY feed, hour_start
