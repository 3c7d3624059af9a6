SELECT doc_seq, kind, NULL::BIGINT AS line_no, 'unreadable' AS reason
FROM landed_docs
WHERE kind IN ('report', 'cve_log') AND text IS NULL
UNION ALL
SELECT doc_seq, kind, NULL, 'no_subsystem'
FROM landed_docs JOIN report_subsystems USING (doc_seq)
WHERE text IS NOT NULL AND subsys IS NULL
UNION ALL
SELECT doc_seq, 'cve_log', line_no, CASE WHEN kver IS NULL THEN 'no_version' ELSE 'no_reference' END
FROM cve_actions LEFT JOIN branch_versions USING (branch)
WHERE kver IS NULL OR ref IS NULL
