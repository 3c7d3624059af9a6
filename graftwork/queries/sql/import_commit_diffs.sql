SELECT full_sha, row_number() OVER (PARTITION BY full_sha ORDER BY header_line) - 1 AS hunk_no,
       filled, path, old_start, old_count, new_start, new_count,
       count(*) FILTER (line[1] = '+') AS added, count(*) FILTER (line[1] = '-') AS removed
FROM hunk_lines JOIN completed_diffs ON owner = full_sha
GROUP BY full_sha, header_line, filled, path, old_start, old_count, new_start, new_count
