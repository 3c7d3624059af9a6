SELECT 'fix' AS ledger, 'added' AS event, id, sha, branch, doc_seq, line_no, subsys AS detail
FROM added_fixes
UNION ALL
SELECT 'cve', 'added', id, sha, branch, doc_seq, line_no, ref FROM added_items
UNION ALL
SELECT ledger, 'skipped', kept_id, sha, branch, doc_seq, line_no, cause FROM skipped_duplicates
UNION ALL
SELECT if(kind = 'report', 'fix', 'cve'), 'rejected', NULL, NULL, NULL, doc_seq, line_no, reason
FROM ingest_rejects
UNION ALL
SELECT 'fix', 'done', id, sha, branch, NULL, NULL, NULL
FROM pending_fixes SEMI JOIN first_acceptances USING (id)
UNION ALL
SELECT 'cve', 'fixed', id, sha, branch, NULL, NULL, resolution
FROM load_cve_logs JOIN last_resolutions USING (id)
UNION ALL
SELECT 'fix', 'dropped', id, sha, branch, NULL, NULL, path
FROM load_fix_reports JOIN settled_commits USING (branch, sha)
