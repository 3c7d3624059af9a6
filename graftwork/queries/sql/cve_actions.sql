WITH carried AS (
    SELECT doc_seq, line_no, l.line, h.ref IS NOT NULL AS is_header,
           last_value(h.ref IGNORE NULLS) OVER (ORDER BY doc_seq, line_no) AS ref,
           '^([^:]+): MANUAL: (might need )?backport(?: of)? ([0-9a-f]+) ' AS pattern
    FROM document_lines l LEFT JOIN log_headers h USING (doc_seq, line_no)
    WHERE kind = 'cve_log'
)
SELECT doc_seq, line_no, ref, regexp_extract(line, pattern, 1) AS branch,
       regexp_extract(line, pattern, 3) AS sha,
       coalesce(regexp_extract(line, pattern, 2), '') <> '' AS potential
FROM carried
WHERE NOT is_header AND regexp_matches(line, pattern)
