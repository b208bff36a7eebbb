-- Each sound match response once, with its participants as a list of JSON values.
SELECT fetch_seq, match_ref, fetched_at, doc,
       TRY_CAST(doc ->> '$.info.gameId' AS BIGINT) AS match_id,
       json_extract(doc, '$.info.participants[*]') AS items,
       CASE WHEN json_type(doc, '$.info.gameCreation') = 'UBIGINT'
            THEN make_timestamptz(1000 * nullif(TRY_CAST(doc ->> '$.info.gameCreation' AS BIGINT), 0))
       END AS started_at,
       CASE WHEN json_type(doc, '$.info.gameDuration') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(doc ->> '$.info.gameDuration' AS INTEGER) END AS duration_seconds,
       CASE WHEN json_type(doc, '$.info.gameVersion') = 'VARCHAR' THEN doc ->> '$.info.gameVersion' END AS game_version,
       CASE WHEN json_type(doc, '$.info.queueId') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(doc ->> '$.info.queueId' AS INTEGER) END AS queue_id
FROM (SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body END AS doc FROM match_fetches)
WHERE json_type(doc) = 'OBJECT'
  AND coalesce(json_type(doc, '$.info'), 'NULL') IN ('NULL', 'OBJECT')
  AND (coalesce(json_type(doc, '$.info.gameId'), 'NULL') = 'NULL'
       OR json_type(doc, '$.info.gameId') IN ('BIGINT', 'UBIGINT')
          AND TRY_CAST(doc ->> '$.info.gameId' AS BIGINT) IS NOT NULL)
  AND coalesce(json_type(doc, '$.info.participants'), 'NULL') IN ('NULL', 'ARRAY')
  AND list_has_all(['NULL', 'OBJECT'], json_type(doc, '$.info.participants[*]'))
  AND list_has_all(['NULL', 'BOOLEAN'], json_type(doc, '$.info.participants[*].win'))
  AND len(list_filter(
      flatten([json_extract(doc, '$.info.participants[*].kills'), json_extract(doc, '$.info.participants[*].deaths'),
               json_extract(doc, '$.info.participants[*].assists')]),
      lambda v: json_type(v) <> 'NULL'
          AND (json_type(v) NOT IN ('BIGINT', 'UBIGINT') OR TRY_CAST(v AS INTEGER) IS NULL))) = 0
