-- Repairs by rewriting the text, which needs the keys and digits to be written without escapes.
WITH sound AS (WITH writes AS {{participant_rows}} FROM {{accepted_writes}}),
mended_fetches AS (
    SELECT * REPLACE (
        regexp_replace(regexp_replace(regexp_replace(body,
            '("(?:gameId|kills|deaths|assists)"\s*:\s*)"(-?)0*([0-9]+)"', '\1\2\3', 'g'),
            '("win"\s*:\s*)1(\s*[,}])', '\1true\2', 'g'),
            '("win"\s*:\s*)0(\s*[,}])', '\1false\2', 'g') AS body)
    FROM match_fetches
    WHERE fetch_seq NOT IN (SELECT fetch_seq FROM {{sound_matches}})
),
mended AS (WITH match_fetches AS (FROM mended_fetches), writes AS {{participant_rows}} FROM {{accepted_writes}}),
applied AS (
    FROM mended m
    WHERE NOT EXISTS (FROM sound s WHERE s.match_id = m.match_id AND s.puuid = m.puuid AND s.fetch_seq > m.fetch_seq)
)
SELECT facts.*, marks.puuid IS NOT NULL AS recovered
FROM (WITH writes AS (FROM sound UNION ALL FROM applied) FROM {{upserted_facts}}) facts
LEFT JOIN (SELECT DISTINCT match_id, puuid FROM applied) marks USING (match_id, puuid)
