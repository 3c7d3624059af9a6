WITH pieces AS (
    SELECT doc_seq, kind,
           CASE kind
               WHEN 'report'
                   THEN string_split_regex(text, '\r\n|[\n-\r\x1C-\x1E\x85\x{2028}\x{2029}]')
               ELSE string_split(text, chr(10))
           END AS lines
    FROM landed_docs
    WHERE kind IN ('report', 'cve_log')
), numbered AS (
    SELECT doc_seq, kind, len(lines) AS n, generate_subscripts(lines, 1) - 1 AS line_no,
           unnest(lines) AS line
    FROM pieces
)
SELECT doc_seq, line_no, kind, line
FROM numbered
WHERE NOT (line = '' AND line_no = n - 1)
