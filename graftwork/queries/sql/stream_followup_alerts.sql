WITH new_lines AS (
    SELECT full_sha,
           unnest(string_split_regex(body, '[\n-\r\x1C-\x1E\x85\x{2028}\x{2029}]')) AS line
    FROM logged_commits ANTI JOIN commits USING (full_sha)
), targets AS (
    SELECT full_sha,
           left(lower(regexp_extract(
               line, '(?:[Ff]ixes:|[Cc][Cc]:.*stable.*#)[\t-\r\x85\pZ]+([0-9A-Fa-f]{6,})', 1
           )), 12) AS target
    FROM new_lines
)
SELECT DISTINCT t.branch, full_sha, target
FROM targets
JOIN patch_commit_tags t ON t.sha = target
ANTI JOIN settled_commits s ON s.branch = t.branch AND s.sha = left(full_sha, 12)
