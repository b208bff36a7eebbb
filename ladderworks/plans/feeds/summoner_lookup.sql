SELECT summoner_id, body IS NOT NULL AS found, body.puuid, body.summoner_level
FROM (
    SELECT DISTINCT item ->> 'summonerId' AS summoner_id
    FROM {{ladder_entries}}
    WHERE json_type(item, '$.summonerId') = 'VARCHAR'
)
LEFT JOIN (
    FROM summoner_fetches
    WHERE body IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY summoner_id ORDER BY fetch_seq DESC) = 1
) USING (summoner_id)
