WITH e AS (
    SELECT change_seq, CASE WHEN json_valid(body) THEN body END AS doc_text FROM position_changes
),
k AS (
    SELECT change_seq, doc_text, coalesce(json_type(doc_text) = 'OBJECT', false) AS ok FROM e
),
o AS (
    SELECT change_seq,
           CASE WHEN ok AND json_extract_string(doc_text, '$.operationType') IS NOT NULL
                THEN json_extract_string(doc_text, '$.operationType') ELSE 'invalid' END AS op,
           ok AND coalesce(json_type(doc_text, '$.fullDocument') = 'OBJECT', false) AS doc
    FROM k
)
SELECT op, CAST(count(DISTINCT change_seq) AS BIGINT) AS events, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT change_seq) FILTER (WHERE doc) AS BIGINT) AS with_document
FROM o GROUP BY op
