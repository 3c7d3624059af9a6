WITH diff_lines AS (
    SELECT NULL AS branch, full_sha AS owner, generate_subscripts(pieces, 1) AS line_no,
           unnest(pieces) AS line
    FROM (SELECT full_sha, string_split(diff, chr(10)) AS pieces FROM completed_diffs)
    UNION ALL
    SELECT branch, path, line_no, line
    FROM tree_lines
    WHERE repo = 'source' AND starts_with(path, 'patches.')
), marked AS (
    SELECT *, lead(line) OVER (PARTITION BY branch, owner ORDER BY line_no) AS following,
           CASE WHEN starts_with(line, '--- ') AND starts_with(following, '+++ ') THEN coalesce(
               nullif(regexp_replace(following[5:], '^b/', ''), '/dev/null'),
               regexp_replace(line[5:], '^a/', '')
           ) END AS opened,
           regexp_extract(
               line, '^@@ -([0-9]{1,9})(?:,([0-9]{1,9}))? \+([0-9]{1,9})(?:,([0-9]{1,9}))? @@',
               ['a', 'b', 'c', 'd']
           ) AS numbers
    FROM diff_lines
), placed AS (
    SELECT branch, owner, line, last_value(opened IGNORE NULLS) OVER so_far AS path,
           last_value(CASE WHEN opened IS NOT NULL OR numbers.a <> '' THEN numbers END IGNORE NULLS)
               OVER so_far AS header,
           max(line_no) FILTER (numbers.a <> '') OVER so_far AS header_line
    FROM marked
    WINDOW so_far AS (PARTITION BY branch, owner ORDER BY line_no)
)
SELECT branch, owner, header_line, path, line, header.a::INTEGER AS old_start,
       coalesce(try_cast(header.b AS INTEGER), 1) AS old_count, header.c::INTEGER AS new_start,
       coalesce(try_cast(header.d AS INTEGER), 1) AS new_count
FROM placed
WHERE path IS NOT NULL AND header.a <> ''
