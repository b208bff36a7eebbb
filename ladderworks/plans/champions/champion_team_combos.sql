WITH seats AS {{full_match_rows}},
picks AS (
    SELECT *, count(*) OVER (PARTITION BY name) / team_count AS share
    FROM (
        SELECT DISTINCT match_id, win, champion_name AS name, (SELECT count(*) / 5 FROM seats) AS team_count
        FROM seats
        WHERE champion_name IS NOT NULL
    )
),
pairs AS (
    SELECT match_id, win, a.team_count, a.name AS champion_1, b.name AS champion_2, a.share * b.share AS expected
    FROM picks a JOIN picks b USING (match_id, win)
    WHERE a.name < b.name
),
combos AS (
    SELECT win, team_count, champion_1, champion_2, NULL AS champion_3, expected FROM pairs
    UNION ALL
    SELECT win, c.team_count, champion_1, champion_2, c.name, expected * c.share
    FROM pairs JOIN picks c USING (match_id, win)
    WHERE champion_2 < c.name
)
SELECT champion_1, champion_2, champion_3, count(*) AS play_count, count(*) FILTER (win) AS win_count,
       {{win_rate}} AS win_rate, play_count / min(team_count) / min(expected) AS lift
FROM combos
GROUP BY champion_1, champion_2, champion_3
HAVING play_count >= 5 AND play_count >= min(team_count) / 5000
