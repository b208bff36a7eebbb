WITH leaderboards AS (FROM players)
SELECT match_ref, count(DISTINCT puuid) AS seed_count,
       CASE WHEN match_ref IN (SELECT match_ref FROM {{sound_matches}}) THEN 'ready'
            WHEN match_ref IN (SELECT match_ref FROM match_fetches WHERE body IS NOT NULL) THEN 'unsound'
            WHEN match_ref IN (SELECT match_ref FROM match_fetches) THEN 'failed'
            ELSE 'missing' END AS state
FROM {{seed_refs}}
GROUP BY match_ref
