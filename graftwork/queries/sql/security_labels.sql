SELECT full_sha, CASE WHEN right(full_sha, 1) < '4' THEN 'test' ELSE 'train' END AS split,
       full_sha IN (
           SELECT full_sha FROM cve_fixes JOIN resolve_hashes USING (sha) WHERE status = 'ok'
       ) AS label
FROM commits
