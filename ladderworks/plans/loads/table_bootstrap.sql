WITH counts AS (
    SELECT 'players' AS table_name, * FROM (
        UNPIVOT (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS '\0' FROM players)
        ON COLUMNS(*) INTO NAME column_name VALUE n)
    UNION ALL
    SELECT 'participant_stats', * FROM (
        UNPIVOT (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS '\0' FROM participant_stats)
        ON COLUMNS(*) INTO NAME column_name VALUE n)
)
SELECT table_name, column_name, CAST(ordinal_position AS INTEGER) AS column_position,
       CASE WHEN c.data_type = 'VARCHAR' THEN 'string' WHEN c.data_type = 'INTEGER' THEN 'int'
            ELSE lower(split_part(c.data_type, ' ', 1)) END AS data_type,
       n[1] AS row_count, n[1] - n[2] AS null_count, n[3] AS distinct_count
FROM counts JOIN information_schema.columns c USING (table_name, column_name)
