SELECT CASE grouping(patch, queue_id) WHEN 0 THEN 'patch_queue' WHEN 1 THEN 'patch' WHEN 2 THEN 'queue' ELSE 'all' END
           AS grain,
       patch, queue_id, champion_name, count(*) AS play_count, count(*) FILTER (win) AS win_count,
       {{win_rate}} AS win_rate
FROM (
    SELECT *, regexp_extract(game_version, '^[^.]*(\.[^.]*)?') AS patch
    FROM {{participant_rows}}
    WHERE is_first AND champion_name IS NOT NULL
)
GROUP BY champion_name, CUBE (patch, queue_id)
