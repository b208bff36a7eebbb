WITH fetches AS (
    SELECT DISTINCT ladder_id, fetch_seq, fetched_at,
           fetch_seq IN (SELECT fetch_seq FROM {{ladder_places}} WHERE reject_reason IS NULL) AS usable
    FROM ladder_fetches
),
refreshed AS (
    SELECT ladder_id, max(last_updated) AS last_updated,
           (epoch_us(coalesce((SELECT max(fetched_at) FROM ladder_fetches), (SELECT max(last_updated) FROM players)))
               - epoch_us(max(last_updated))) / 3600000000 AS age_hours
    FROM {{leaderboard_refresh}} GROUP BY ladder_id
)
SELECT ladder_id,
       CASE WHEN count(fetch_seq) = 0 THEN 'unfetched' WHEN last_updated IS NULL THEN 'missing'
            WHEN NOT last(usable ORDER BY fetch_seq) THEN 'stale' WHEN age_hours > 48 THEN 'overdue'
            ELSE 'current' END AS state,
       count(fetch_seq) AS fetch_count, count(*) FILTER (usable) AS usable_count, last_updated, age_hours
FROM fetches FULL JOIN refreshed USING (ladder_id)
GROUP BY ladder_id, last_updated, age_hours
