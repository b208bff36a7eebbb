SELECT champion_name, n AS play_count, win_count, rate_low, rate_high,
       CAST(row_number() OVER (ORDER BY rate_low DESC, champion_name) AS INTEGER) AS list_position,
       CAST(ceil(5 * list_position / count(*) OVER ()) AS INTEGER) AS tier
FROM (
    SELECT champion_name, count(*) AS n, count(*) FILTER (win) AS win_count, win_count / n AS p,
           CAST(1.96 AS DOUBLE) AS z, z * sqrt(p * (1 - p) / n + z * z / (4 * n * n)) AS margin,
           if(win_count = 0, 0, (p + z * z / (2 * n) - margin) / (1 + z * z / n)) AS rate_low,
           (p + z * z / (2 * n) + margin) / (1 + z * z / n) AS rate_high
    FROM participant_stats
    WHERE champion_name IS NOT NULL
    GROUP BY champion_name
)
