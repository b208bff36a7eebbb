-- The best 100 entries of every sound ladder response, with the reason why one cannot be stored.
SELECT * EXCLUDE (fault), place AS leaderboard_rank,
       coalesce(fault, if(place > min(place) OVER (PARTITION BY fetch_seq, puuid, fault), 'repeated_player', NULL))
           AS reject_reason
FROM (
    SELECT *, CASE WHEN puuid IS NULL THEN 'no_puuid'
                   WHEN length(puuid) > 100 THEN 'puuid_too_long'
                   WHEN length(division) > 10 THEN 'division_too_long' END AS fault
    FROM {{ladder_entries}}
    WHERE place <= 100
)
