SELECT match_id, count(*) AS row_count, count(*) FILTER (win) AS winners, count(*) FILTER (NOT win) AS losers,
       count(*) FILTER (win IS NULL) AS undecided, CAST(coalesce(sum(kills), 0) AS BIGINT) AS total_kills,
       count(*) FILTER (champion_name IS NULL OR kills IS NULL OR deaths IS NULL OR assists IS NULL) AS incomplete_rows,
       CASE WHEN row_count <> 10 THEN 'odd_size'
            WHEN undecided > 0 THEN 'undecided'
            WHEN winners <> 5 THEN 'unbalanced'
            WHEN count(champion_name) > count(DISTINCT win || champion_name) THEN 'repeated_champion'
            WHEN incomplete_rows > 0 THEN 'incomplete'
            ELSE 'ok' END AS verdict
FROM participant_stats
GROUP BY match_id
