WITH commonest AS (
    SELECT full_sha, subsys AS label
    FROM fixes JOIN resolve_hashes USING (sha)
    GROUP BY full_sha, subsys
    QUALIFY row_number() OVER (PARTITION BY full_sha ORDER BY count(*) DESC, subsys) = 1
)
SELECT full_sha,
       CASE WHEN label IS NULL THEN 'unlabelled'
            WHEN right(full_sha, 1) < '4' THEN 'test'
            ELSE 'train' END AS split,
       label
FROM commits LEFT JOIN commonest USING (full_sha)
