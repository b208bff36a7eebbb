WITH RECURSIVE pairs AS {{premade_pairs}},
links AS (SELECT puuid_a AS puuid, puuid_b AS partner FROM pairs UNION ALL SELECT puuid_b, puuid_a FROM pairs),
reach AS (
    SELECT puuid, puuid AS other FROM links
    UNION
    SELECT reach.puuid, links.partner FROM reach JOIN links ON reach.other = links.puuid
)
SELECT puuid, min(other) AS group_id, count(*) AS group_size,
       (SELECT CAST(count(*) AS INTEGER) FROM links WHERE links.puuid = reach.puuid) AS partner_count
FROM reach
GROUP BY puuid
