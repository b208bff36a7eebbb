-- The participants of all sound match responses. is_first and is_newest mark those of a game's first and newest
-- document.
SELECT *, (fetch_seq, participant_pos) AS write_order,
       item ->> 'puuid' AS puuid, item ->> 'summonerName' AS summoner_name, item ->> 'championName' AS champion_name,
       TRY_CAST(item ->> 'win' AS BOOLEAN) AS win, TRY_CAST(item ->> 'kills' AS INTEGER) AS kills,
       TRY_CAST(item ->> 'deaths' AS INTEGER) AS deaths, TRY_CAST(item ->> 'assists' AS INTEGER) AS assists,
       match_id IS NOT NULL AND fetch_seq = min(fetch_seq) OVER (PARTITION BY match_id) AS is_first,
       match_id IS NOT NULL AND fetch_seq = max(fetch_seq) OVER (PARTITION BY match_id) AS is_newest
FROM (
    SELECT * EXCLUDE (doc, items),
           unnest(items) AS item, CAST(generate_subscripts(items, 1) - 1 AS INTEGER) AS participant_pos
    FROM {{sound_matches}}
)
