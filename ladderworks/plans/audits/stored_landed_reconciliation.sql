WITH documents AS (FROM {{participant_rows}} WHERE is_newest AND match_id IN (SELECT match_id FROM participant_stats)),
compared AS (
    SELECT match_id, puuid, s.match_id IS NOT NULL AS is_stored, l.match_id IS NOT NULL AS is_landed,
           concat_ws(',', if(s.summoner_name IS DISTINCT FROM l.summoner_name, 'summoner_name', NULL),
                          if(s.champion_name IS DISTINCT FROM l.champion_name, 'champion_name', NULL),
                          if(s.win IS DISTINCT FROM l.win, 'win', NULL),
                          if(s.kills IS DISTINCT FROM l.kills, 'kills', NULL),
                          if(s.deaths IS DISTINCT FROM l.deaths, 'deaths', NULL),
                          if(s.assists IS DISTINCT FROM l.assists, 'assists', NULL)) AS differing
    FROM (FROM participant_stats WHERE match_id IN (SELECT match_id FROM documents)) s
    FULL JOIN (
        FROM documents
        WHERE puuid IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY match_id, puuid ORDER BY participant_pos) = 1
    ) l USING (match_id, puuid)
)
SELECT match_id, puuid,
       CASE WHEN NOT is_landed THEN 'only_stored' WHEN NOT is_stored THEN 'only_landed'
            WHEN regexp_matches(differing, 'name|win') THEN 'kept_differs'
            WHEN differing <> '' THEN 'counters_differ' ELSE 'equal' END AS finding,
       if(is_stored AND is_landed, differing, NULL) AS differing_columns
FROM compared
