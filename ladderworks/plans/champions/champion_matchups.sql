WITH seats AS (FROM {{full_match_rows}} WHERE champion_name IS NOT NULL)
SELECT a.champion_name, b.champion_name AS opponent_name,
       count(*) AS play_count, count(*) FILTER (a.win) AS win_count, {{win_rate}} AS win_rate
FROM seats a JOIN seats b ON a.match_id = b.match_id AND a.win <> b.win
GROUP BY a.champion_name, b.champion_name
