WITH repairs AS (
    SELECT release, l.full_sha AS fixer, target_sha,
           greatest(epoch_us(fix.commit_time) - epoch_us(bug.commit_time), 0) / 86400e6 AS waited
    FROM fix_links l
    JOIN commits fix ON fix.full_sha = l.full_sha
    JOIN commits bug ON bug.full_sha = target_sha
    JOIN containing_release r ON r.full_sha = target_sha
    WHERE l.full_sha <> target_sha
), first_repairs AS (
    SELECT target_sha AS full_sha, min(waited) AS waited FROM repairs GROUP BY target_sha
)
SELECT release, count(*) AS n_commits, count(waited) AS n_fixed,
       (SELECT count(DISTINCT fixer) FROM repairs WHERE repairs.release = r.release) AS n_fixes,
       avg(waited) AS mean_days
FROM containing_release r LEFT JOIN first_repairs USING (full_sha)
GROUP BY release
