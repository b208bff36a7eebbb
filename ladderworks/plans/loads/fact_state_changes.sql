WITH states AS MATERIALIZED {{fact_table_retention}}
SELECT later.state_no, later.match_id, later.puuid,
    CASE WHEN earlier.state_no IS NULL THEN 'added' ELSE 'changed' END AS change,
    earlier.kills AS old_kills, earlier.deaths AS old_deaths, earlier.assists AS old_assists,
    later.kills, later.deaths, later.assists
FROM states AS later
LEFT JOIN states AS earlier
    ON earlier.state_no = later.state_no - 1 AND earlier.match_id = later.match_id AND earlier.puuid = later.puuid
WHERE later.state_no > 4 AND (
    earlier.state_no IS NULL
    OR earlier.kills IS DISTINCT FROM later.kills
    OR earlier.deaths IS DISTINCT FROM later.deaths
    OR earlier.assists IS DISTINCT FROM later.assists
)
