SELECT full_sha, file_no,
       CASE WHEN contains(path, '/') THEN regexp_extract(path, '(?s)^(.*)/', 1) ELSE '.' END AS dir,
       regexp_extract(path, '[^/]*$') AS file
FROM (
    SELECT full_sha, (generate_subscripts(files, 1) - 1)::INTEGER AS file_no, unnest(files) AS path
    FROM commits
)
