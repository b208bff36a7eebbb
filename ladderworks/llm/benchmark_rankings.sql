WITH terms AS (
    SELECT is_item, id, row_no, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM (
        SELECT *, row_number() OVER () AS row_no
        FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
              UNION ALL SELECT DISTINCT true, item_id, text FROM benchmark)
    )
), counts AS MATERIALIZED (
    SELECT is_item, id, row_no, term, count(*) AS tf, sum(count(*)) OVER (PARTITION BY row_no) AS n
    FROM terms
    GROUP BY is_item, id, row_no, term
), corpus AS (
    SELECT count(DISTINCT row_no) AS documents, sum(tf) AS length FROM counts WHERE NOT is_item
), worth AS (
    SELECT id, row_no, term,
           floor(1000 * ln((2 * documents + 2) / (2 * count(*) OVER (PARTITION BY term) + 1)))::BIGINT
               * (1000000000 * tf // (1000 * tf + 8 * (25 + 75 * n * documents // length))) AS points
    FROM counts, corpus
    WHERE NOT is_item
), scores AS (
    SELECT item.row_no AS item, item.id AS item_id, worth.id AS doc_id, sum(item.tf * points)::BIGINT AS score
    FROM counts item JOIN worth USING (term)
    WHERE is_item
    GROUP BY item.row_no, item.id, worth.row_no, worth.id
)
SELECT item_id, (row_number() OVER (PARTITION BY item ORDER BY score DESC, doc_id))::INTEGER AS rank, doc_id, score
FROM scores
WHERE score > 0
QUALIFY rank <= 10
