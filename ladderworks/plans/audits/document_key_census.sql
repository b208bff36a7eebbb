WITH objects AS (
    SELECT *, count(*) OVER (PARTITION BY object_kind) AS total
    FROM (
        SELECT 'entry' AS object_kind, fetched_at, item FROM {{ladder_entries}}
        UNION ALL
        SELECT 'participant', fetched_at, item FROM {{participant_rows}}
    )
)
SELECT object_kind, member.key AS json_key,
       count(*) FILTER (json_type(member.value) <> 'NULL') AS value_count,
       count(*) - value_count AS null_count, total - count(*) AS absent_count, min(fetched_at) AS first_seen_at
FROM (SELECT *, unnest(map_entries(CAST(item AS MAP(VARCHAR, JSON)))) AS member FROM objects)
GROUP BY object_kind, json_key, total
