WITH docs AS (
    SELECT row_number() OVER () AS doc, doc_id, md5(coalesce(text, '')) AS digest,
        string_split(coalesce(text, ''), chr(10)) AS parts
    FROM documents
), lines AS (
    SELECT doc, doc_id, digest, unnest(parts) AS line, generate_subscripts(parts, 1) AS position FROM docs
), keyed AS MATERIALIZED (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), common AS (
    SELECT key, true AS dropped FROM keyed WHERE key != '' GROUP BY key HAVING count(DISTINCT (doc_id, digest)) >= 10
)
SELECT doc_id, count(*) AS n_lines, count(dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (dropped IS NULL), '')) AS kept_sha256
FROM keyed LEFT JOIN common USING (key) GROUP BY doc, doc_id
