WITH writes AS {{batch_writes}}
SELECT row_seq, batch_id, match_id, puuid, if(earlier IS NULL, 'insert', 'update') AS action,
       earlier[1] AS old_kills, earlier[2] AS old_deaths, earlier[3] AS old_assists, kills, deaths, assists
FROM (
    SELECT w.*, coalesce(lag([w.kills, w.deaths, w.assists]) OVER (PARTITION BY match_id, puuid ORDER BY row_seq),
                         if(s.match_id IS NULL, NULL, [s.kills, s.deaths, s.assists])) AS earlier
    FROM {{accepted_writes}} w LEFT JOIN participant_stats s USING (match_id, puuid)
)
WHERE earlier IS DISTINCT FROM [kills, deaths, assists]
