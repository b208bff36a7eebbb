-- The ten most recent matches of each seed.
SELECT * FROM {{listed_refs}} WHERE is_current AND history_pos < 10 AND puuid IN {{seeds}}
