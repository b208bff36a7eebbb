WITH runs AS (
    SELECT batch_id, ntile(6) OVER (ORDER BY batch_id) AS run FROM (SELECT DISTINCT batch_id FROM participant_batches)
), numbered AS (
    SELECT DISTINCT *, (run, row_seq) AS write_order FROM participant_batches JOIN runs USING (batch_id)
)
SELECT 4 AS state_no, * FROM (WITH writes AS (FROM numbered WHERE run <= 4) FROM {{upserted_facts}})
UNION ALL SELECT 5, * FROM (WITH writes AS (FROM numbered WHERE run <= 5) FROM {{upserted_facts}})
UNION ALL SELECT 6, * FROM (WITH writes AS (FROM numbered) FROM {{upserted_facts}})
