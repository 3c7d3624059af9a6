WITH body_lines AS (
    SELECT full_sha, generate_subscripts(lines, 1) - 1 AS line_no, unnest(lines) AS line
    FROM (
        SELECT full_sha,
               string_split_regex(body, '\r\n|[\n-\r\x1C-\x1E\x85\x{2028}\x{2029}]') AS lines
        FROM commits
    )
)
SELECT full_sha, line_no, line,
       lower(regexp_extract(
           line, '(?:[Ff]ixes:|[Cc][Cc]:.*stable.*#)[\t-\r\x85\pZ]+([0-9A-Fa-f]{6,})', 1
       )) AS target
FROM body_lines
WHERE target <> ''
