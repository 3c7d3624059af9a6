WITH levels AS (
    SELECT branch, (kver // 100) || '.' || (kver % 100) AS series,
           ('0' || regexp_extract(line, '^.*=[0-9]+\.[0-9]+(?:\.([0-9]+))?', 1))::DOUBLE AS own_level
    FROM tree_lines JOIN branch_versions USING (branch)
    WHERE repo = 'source' AND path = 'rpm/config.sh' AND starts_with(line, 'SRCVERSION=')
    QUALIFY row_number() OVER (PARTITION BY branch ORDER BY line_no) = 1
), named AS (
    SELECT path,
           regexp_extract(line, '(?:^commit|[Uu]pstream (?:id|commit)) ([0-9a-f]{12,40})', 1)
               AS prefix,
           regexp_extract(path, '^releases/[0-9]+\.[0-9]+\.([0-9]{1,9})/', 1) AS digits
    FROM tree_lines
    WHERE repo = 'stable' AND prefix <> ''
    QUALIFY row_number() OVER (PARTITION BY path ORDER BY line_no) = 1
), offered AS (
    SELECT branch, full_sha, series, try_cast(digits AS INTEGER) AS level, path, subject,
           full_sha[:12] AS sha
    FROM named
    JOIN hash_prefixes USING (prefix)
    JOIN commits ON full_sha = resolved
    JOIN levels ON starts_with(path, 'queue-' || series || '/')
        OR starts_with(path, 'releases/' || series || '.' || digits || '/')
           AND try_cast(digits AS INTEGER) > own_level
)
SELECT branch, full_sha, series, min(level) AS first_level, min(path) AS path, subject
FROM offered ANTI JOIN settled_commits USING (branch, sha) ANTI JOIN fixes USING (branch, sha)
GROUP BY branch, full_sha, series, subject
