-- The stored rows of matches with exactly five winners and five losers.
SELECT *
FROM participant_stats
WHERE match_id IN (
    SELECT match_id FROM participant_stats GROUP BY match_id
    HAVING count(*) = 10 AND count(*) FILTER (win) = 5 AND count(*) FILTER (NOT win) = 5
)
