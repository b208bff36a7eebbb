-- Each sound ladder response once, with its entries as a list of JSON values.
SELECT fetch_seq, ladder_id, fetched_at, json_extract(doc, '$.entries[*]') AS items
FROM (SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body END AS doc FROM ladder_fetches)
WHERE json_type(doc) = 'OBJECT'
  AND coalesce(json_type(doc, '$.entries'), 'NULL') IN ('NULL', 'ARRAY')
  AND list_has_all(['NULL', 'OBJECT'], json_type(doc, '$.entries[*]'))
  AND list_has_all(['NULL', 'BOOLEAN'], flatten([
      json_type(doc, '$.entries[*].veteran'), json_type(doc, '$.entries[*].inactive'),
      json_type(doc, '$.entries[*].freshBlood'), json_type(doc, '$.entries[*].hotStreak')]))
  AND len(list_filter(
      flatten([json_extract(doc, '$.entries[*].leaguePoints'), json_extract(doc, '$.entries[*].wins'),
               json_extract(doc, '$.entries[*].losses')]),
      lambda v: json_type(v) <> 'NULL'
          AND (json_type(v) NOT IN ('BIGINT', 'UBIGINT') OR TRY_CAST(v AS INTEGER) IS NULL))) = 0
