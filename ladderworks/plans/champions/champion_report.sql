-- The champion report over the relation "facts", which the enclosing statement defines.
SELECT champion_name, count(champion_name) AS play_count, count(*) FILTER (win) AS win_count, {{win_rate}} AS win_rate
FROM facts
GROUP BY champion_name
ORDER BY play_count DESC
