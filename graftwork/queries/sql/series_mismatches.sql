WITH listed AS (
    SELECT branch,
           regexp_replace(split_part(line, '#', 1), '^[\t-\r ]+|[\t-\r ]+$', '', 'g') AS patch,
           count(*) AS listings
    FROM tree_lines
    WHERE repo = 'source' AND path = 'series.conf' AND patch <> ''
    GROUP BY branch, patch
), present AS (
    SELECT DISTINCT branch, path AS patch, true AS has_file
    FROM tree_lines
    WHERE repo = 'source' AND starts_with(path, 'patches.')
)
SELECT branch, patch AS path,
       CASE WHEN listings IS NULL THEN 'not_applied'
            WHEN NOT starts_with(patch, 'patches.') THEN 'outside_patch_folders'
            WHEN has_file IS NULL THEN 'no_file'
            WHEN listings > 1 THEN 'listed_twice' END AS problem
FROM listed FULL JOIN present USING (branch, patch)
WHERE problem IS NOT NULL
