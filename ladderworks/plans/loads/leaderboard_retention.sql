WITH runs AS (
    SELECT fetch_seq, ntile(4) OVER (ORDER BY fetch_seq) AS run
    FROM (SELECT DISTINCT fetch_seq FROM main.ladder_fetches)
), numbered AS (
    FROM main.ladder_fetches JOIN runs USING (fetch_seq)
)
SELECT 3 AS state_no, *
FROM (WITH ladder_fetches AS (SELECT * EXCLUDE (run) FROM numbered WHERE run <= 3) FROM {{leaderboard_refresh}})
UNION ALL SELECT 4, * FROM {{leaderboard_refresh}}
