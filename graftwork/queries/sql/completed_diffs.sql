WITH known AS (
    SELECT full_sha, diff FROM commits
    UNION ALL
    SELECT full_sha, diff FROM import_commit_logs WHERE is_new
), exported AS (
    SELECT full_sha, diff AS found
    FROM logged_commits
    WHERE diff IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY full_sha ORDER BY doc_seq, record_no) = 1
)
SELECT full_sha, coalesce(diff, found) AS diff, known.diff IS NULL AND found IS NOT NULL AS filled
FROM known LEFT JOIN exported USING (full_sha)
