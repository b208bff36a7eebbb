WITH erased AS (
    SELECT puuid FROM history_fetches GROUP BY puuid HAVING last(http_status ORDER BY fetch_seq) = 404
), own_rows AS (
    SELECT *, (puuid IN (FROM erased)) IS TRUE AS goes
    FROM (SELECT 'players' AS table_name, puuid FROM players
          UNION ALL SELECT 'participant_stats', puuid FROM participant_stats
          UNION ALL SELECT 'participant_batches', puuid FROM participant_batches
          UNION ALL SELECT 'history_fetches', puuid FROM history_fetches
          UNION ALL SELECT 'summoner_fetches', body.puuid FROM summoner_fetches)
), bodies AS MATERIALIZED (
    SELECT table_name, body, list_transform(items, lambda item: item ->> 'puuid') AS puuids
    FROM (SELECT 'ladder_fetches' AS table_name, body, items
          FROM ladder_fetches LEFT JOIN {{sound_ladders}} USING (fetch_seq)
          UNION ALL SELECT 'match_fetches', body, items
          FROM match_fetches LEFT JOIN {{sound_matches}} USING (fetch_seq))
), outcomes AS (
    SELECT table_name, goes, false AS changes FROM own_rows
    UNION ALL SELECT table_name, false,
        EXISTS (FROM erased WHERE if(puuids IS NULL, contains(body, puuid), list_contains(puuids, puuid)))
    FROM bodies
), remaining AS (
    SELECT table_name, count(DISTINCT puuid) AS player_count
    FROM (SELECT table_name, puuid FROM own_rows UNION ALL SELECT table_name, unnest(puuids) FROM bodies)
    ANTI JOIN erased USING (puuid)
    GROUP BY table_name
)
SELECT table_name, count(*) FILTER (goes) AS deleted_rows, count(*) FILTER (changes) AS changed_rows,
       count(*) FILTER (NOT goes) AS row_count, coalesce(max(player_count), 0) AS player_count
FROM (SELECT unnest(['players', 'participant_stats', 'participant_batches', 'ladder_fetches', 'history_fetches',
                     'match_fetches', 'summoner_fetches']) AS table_name)
LEFT JOIN outcomes USING (table_name)
LEFT JOIN remaining USING (table_name)
GROUP BY table_name
