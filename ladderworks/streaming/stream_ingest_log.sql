WITH responses AS (SELECT fetch_seq, outcome, ntile(3) OVER (ORDER BY fetch_seq) AS batch_no FROM {{match_documents_scan}}),
writes AS (FROM {{participant_rows}} JOIN responses USING (fetch_seq)),
accepted AS {{accepted_writes}},
states AS (
    SELECT batch_no, match_id, puuid, last([kills, deaths, assists] ORDER BY write_order) AS counters
    FROM accepted
    GROUP BY batch_no, match_id, puuid
    UNION ALL
    SELECT 0, match_id, puuid, [kills, deaths, assists] FROM participant_stats
),
effects AS (
    SELECT batch_no, count(*) AS loaded, count(*) FILTER (earlier IS NULL) AS inserted,
           count(*) FILTER (earlier IS NOT DISTINCT FROM counters) AS confirmed
    FROM (SELECT *, lag(counters) OVER (PARTITION BY match_id, puuid ORDER BY batch_no) AS earlier FROM states)
    GROUP BY batch_no
),
batches AS (
    SELECT batch_no, count(*) AS responses, min(fetch_seq) AS first_seq, max(fetch_seq) AS last_seq,
           count(*) FILTER (outcome = 'failed') AS failed_fetches,
           count(*) FILTER (outcome IN ('unreadable', 'mistyped')) AS unsound_bodies,
           count(*) FILTER (outcome IN ('ok', 'no_info', 'no_participants')) AS documents
    FROM responses
    GROUP BY batch_no
)
SELECT batches.*,
       (SELECT count(*) FROM writes WHERE batch_no = batches.batch_no) AS participant_rows,
       (SELECT count(*) FROM writes WHERE batch_no = batches.batch_no)
           - (SELECT count(*) FROM accepted WHERE batch_no = batches.batch_no) AS rejected_rows,
       coalesce(loaded, 0) AS loaded_rows, coalesce(inserted, 0) AS inserted_rows,
       coalesce(loaded - inserted - confirmed, 0) AS corrected_rows, coalesce(confirmed, 0) AS confirmed_rows
FROM batches LEFT JOIN effects USING (batch_no)
