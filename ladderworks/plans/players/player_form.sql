SELECT puuid, match_id,
       CAST(count(*) OVER recent AS INTEGER) AS recent_plays,
       CAST(count(*) FILTER (win) OVER recent AS INTEGER) AS recent_wins,
       (sum(coalesce(kills, 0)) OVER recent + sum(coalesce(assists, 0)) OVER recent)
           / greatest(sum(coalesce(deaths, 0)) OVER recent, 1) AS recent_kda,
       CASE WHEN win THEN 1 WHEN NOT win THEN -1 ELSE 0 END
           * row_number() OVER (PARTITION BY puuid, win, island ORDER BY match_id) AS streak
FROM (
    SELECT *, row_number() OVER (PARTITION BY puuid ORDER BY match_id)
              - row_number() OVER (PARTITION BY puuid, win ORDER BY match_id) AS island
    FROM participant_stats
)
WINDOW recent AS (PARTITION BY puuid ORDER BY match_id ROWS 9 PRECEDING)
