SELECT match_ref, count(DISTINCT puuid) AS player_count, count(DISTINCT fetch_seq) AS listing_count
FROM {{listed_refs}}
GROUP BY match_ref
