-- Stripping accents and case stands in for the Unicode collation, which it equals on Latin names.
SELECT *, {{win_rate}} AS win_rate
FROM (
    SELECT min(s.champion_name) AS first_spelling,
           last(s.champion_name ORDER BY s.play_count, s.champion_name) AS champion_name,
           count(s.champion_name) AS spelling_count,
           CAST(sum(s.play_count) AS BIGINT) AS play_count, CAST(sum(s.win_count) AS BIGINT) AS win_count
    FROM {{champion_stats}} s
    GROUP BY lower(strip_accents(s.champion_name))
)
