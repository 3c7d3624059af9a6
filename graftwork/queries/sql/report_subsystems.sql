WITH separators AS (
    SELECT doc_seq, min(line_no) AS separator_line
    FROM document_lines
    WHERE starts_with(line, '==========')
    GROUP BY doc_seq
), subjects AS (
    SELECT doc_seq, arg_max(regexp_extract(line, pattern, 1), line_no) AS subsys
    FROM (
        SELECT *, '^Subject: .* Pending Fixes(?: Update)? \([^)]+\) for (.*)$' AS pattern
        FROM document_lines LEFT JOIN separators USING (doc_seq)
    )
    WHERE regexp_matches(line, pattern) AND (separator_line IS NULL OR line_no < separator_line)
    GROUP BY doc_seq
)
SELECT doc_seq, subsys, separator_line
FROM landed_docs LEFT JOIN subjects USING (doc_seq) LEFT JOIN separators USING (doc_seq)
WHERE kind = 'report'
