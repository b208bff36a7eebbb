WITH RECURSIVE leaderboards AS (FROM players),
leads AS MATERIALIZED (
    SELECT DISTINCT h.puuid, p.puuid AS met
    FROM {{listed_refs}} h JOIN {{participant_rows}} p USING (match_ref)
    WHERE is_current AND history_pos < 10 AND p.puuid IS NOT NULL
),
reached (puuid, hops) USING KEY (puuid) AS (
    SELECT puuid, 0 FROM {{seeds}}
    UNION ALL
    SELECT DISTINCT met, hops + 1 FROM reached JOIN leads USING (puuid)
    WHERE met NOT IN (SELECT puuid FROM recurring.reached)
)
FROM reached
