WITH body AS (
    SELECT doc_seq, line_no, line,
           count(*) FILTER (line = '') OVER (PARTITION BY doc_seq ORDER BY line_no) AS paragraph
    FROM document_lines JOIN report_subsystems USING (doc_seq)
    WHERE subsys IS NOT NULL AND line_no > separator_line
), heads AS (
    SELECT doc_seq, paragraph, min(line_no) AS head_no, left(arg_min(line, line_no), 12) AS sha
    FROM body
    WHERE regexp_matches(line, '^[0-9a-f]{12}')
    GROUP BY doc_seq, paragraph
)
SELECT doc_seq, line_no, line, sha, line_no = head_no AS is_head
FROM body JOIN heads USING (doc_seq, paragraph)
WHERE line_no >= head_no
