WITH firsts AS (
    SELECT branch, regexp_extract(line, '^.*=([0-9]+)\.([0-9]+)', ['major', 'minor']) AS parts
    FROM tree_lines
    WHERE repo = 'source' AND path = 'rpm/config.sh' AND starts_with(line, 'SRCVERSION=')
    QUALIFY row_number() OVER (PARTITION BY branch ORDER BY line_no) = 1
)
SELECT branch,
       try_cast(try_cast(parts.major AS DOUBLE) * 100 + try_cast(parts.minor AS DOUBLE) AS INTEGER)
           AS kver
FROM firsts
WHERE kver IS NOT NULL
