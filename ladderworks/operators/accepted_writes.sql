-- The storable rows of the relation "writes", which the enclosing statement defines.
SELECT *
FROM writes
WHERE match_id IS NOT NULL AND length(puuid) <= 100
  AND coalesce(length(summoner_name), 0) <= 100 AND coalesce(length(champion_name), 0) <= 50
