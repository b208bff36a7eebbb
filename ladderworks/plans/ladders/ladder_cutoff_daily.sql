SELECT ladder_id, CAST(timezone('UTC', fetched_at) AS DATE) AS fetch_date, CAST(count(*) AS INTEGER) AS entry_count,
       max(league_points) AS top_points,
       max(league_points) FILTER (place = 20) AS points_at_20,
       max(league_points) FILTER (place = 100) AS points_at_100,
       median(league_points) AS median_points
FROM {{ladder_entries}}
GROUP BY ladder_id, fetched_at, fetch_seq
QUALIFY row_number() OVER (PARTITION BY ladder_id, fetch_date ORDER BY fetched_at DESC, fetch_seq DESC) = 1
