WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), numbered AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER ahead AS shingle
    FROM numbered
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
    QUALIFY count(*) OVER ahead = least(n_words, 3)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT one.doc_id AS a, other.doc_id AS b, count(*) AS common
    FROM shingles AS one JOIN shingles AS other USING (shingle) GROUP BY ALL
), links AS (
    SELECT a, b FROM shared JOIN sizes AS one ON a = one.doc_id JOIN sizes AS other ON b = other.doc_id
    WHERE 100 * common >= 90 * (one.n_shingles + other.n_shingles - common)
), reached(doc_id, member) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON member = a
)
SELECT doc_id, n_shingles, min(member) AS component_id, doc_id = min(member) AS kept
FROM sizes JOIN reached USING (doc_id)
GROUP BY doc_id, n_shingles
