WITH seats AS (SELECT *, count(*) OVER (PARTITION BY puuid) AS plays FROM {{full_match_rows}})
SELECT a.puuid AS puuid_a, b.puuid AS puuid_b, count(*) AS play_count, count(*) FILTER (win) AS win_count,
       {{win_rate}} AS win_rate, a.plays AS plays_a, b.plays AS plays_b
FROM seats a JOIN seats b USING (match_id, win)
WHERE a.puuid < b.puuid
GROUP BY a.puuid, b.puuid, a.plays, b.plays
HAVING play_count >= 5 AND 4 * play_count >= greatest(a.plays, b.plays)
