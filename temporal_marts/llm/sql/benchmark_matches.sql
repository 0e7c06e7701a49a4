WITH document_terms AS (
    SELECT doc_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM documents
), item_terms AS (
    SELECT item_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM benchmark
), totals AS (
    SELECT count(DISTINCT doc_id) AS documents, count(*) AS terms FROM document_terms
), normalisers AS (
    SELECT doc_id, 25 + (75 * count(*) * any_value(documents)) // any_value(terms) AS m FROM document_terms, totals GROUP BY doc_id
), postings AS (
    SELECT term, doc_id, count(*) AS times FROM document_terms GROUP BY term, doc_id
), weights AS (
    SELECT term, floor(1000 * ln((2 * any_value(documents) + 2) / (2 * count(*) + 1)))::BIGINT AS weight FROM postings, totals GROUP BY term
), scores AS (
    SELECT item_id, doc_id, sum(weight * ((1000000000 * times) // (1000 * times + 8 * m)))::BIGINT AS score
    FROM item_terms JOIN postings USING (term) JOIN weights USING (term) JOIN normalisers USING (doc_id)
    GROUP BY item_id, doc_id
), ranked AS (
    SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INTEGER AS rank, doc_id, score
    FROM scores WHERE score > 0
)
SELECT * FROM ranked WHERE rank <= 10
