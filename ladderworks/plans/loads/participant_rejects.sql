SELECT DISTINCT row_seq, batch_id, match_id, puuid,
       CASE WHEN match_id IS NULL THEN 'null_match_id'
            WHEN puuid IS NULL THEN 'null_puuid'
            WHEN length(puuid) > 100 THEN 'puuid_too_long'
            WHEN length(summoner_name) > 100 THEN 'name_too_long'
            WHEN length(champion_name) > 50 THEN 'champion_too_long' END AS reject_reason
FROM participant_batches
WHERE reject_reason IS NOT NULL
