WITH patch_changes AS (
    SELECT *, count(*) OVER (PARTITION BY branch, path) AS patch_size
    FROM (
        SELECT DISTINCT branch, path, line
        FROM tree_lines ANTI JOIN patch_commit_tags USING (branch, path)
        WHERE repo = 'source' AND starts_with(path, 'patches.')
          AND left(line, 1) IN ('+', '-') AND left(line, 3) NOT IN ('+++', '---')
    )
), commit_changes AS (
    SELECT *, count(*) OVER (PARTITION BY full_sha) AS commit_size
    FROM (SELECT DISTINCT full_sha, unnest(string_split(diff, chr(10))) AS line FROM commits)
    WHERE left(line, 1) IN ('+', '-') AND left(line, 3) NOT IN ('+++', '---')
)
SELECT branch, path, full_sha, count(*) / (patch_size + commit_size - count(*)) AS similarity
FROM patch_changes JOIN commit_changes USING (line)
GROUP BY branch, path, full_sha, patch_size, commit_size
HAVING similarity >= 0.6
