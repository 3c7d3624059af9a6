SELECT * EXCLUDE (doc_seq, record_no), full_sha NOT IN (SELECT full_sha FROM commits) AS is_new
FROM logged_commits
QUALIFY row_number() OVER (PARTITION BY full_sha ORDER BY doc_seq, record_no) = 1
