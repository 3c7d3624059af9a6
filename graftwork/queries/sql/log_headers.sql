SELECT doc_seq, line_no, line, regexp_extract(line, '^Security fix for (.*) with CVSS', 1) AS ref
FROM document_lines
WHERE kind = 'cve_log' AND regexp_matches(line, '^Security fix for (.*) with CVSS')
