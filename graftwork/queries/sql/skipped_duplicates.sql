SELECT c.doc_seq, c.line_no, 'fix' AS ledger, sha, branch, kept.id AS kept_id,
       CASE WHEN kept.id IN (SELECT id FROM fixes) THEN 'stored' ELSE 'batch' END AS cause,
       c.subsys <> kept.subsys OR c.via IS DISTINCT FROM kept.via AS differs
FROM report_candidates c
JOIN load_fix_reports kept USING (sha, branch)
ANTI JOIN added_fixes USING (doc_seq, line_no)
UNION ALL
SELECT a.doc_seq, a.line_no, 'cve', sha, branch, kept.id,
       CASE WHEN kept.id IN (SELECT id FROM cve_fixes) THEN 'stored' ELSE 'batch' END,
       a.ref <> kept.ref OR a.potential <> kept.potential
FROM usable_actions a
JOIN load_cve_logs kept USING (sha, branch)
ANTI JOIN added_items USING (doc_seq, line_no)
