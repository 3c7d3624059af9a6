WITH records AS (
    SELECT doc_seq, generate_subscripts(pieces, 1) AS record_no, unnest(pieces) AS record
    FROM (
        SELECT doc_seq, string_split(text, chr(30)) AS pieces
        FROM landed_docs
        WHERE kind = 'commit_log'
    )
)
SELECT doc_seq, record_no, f[1] AS full_sha, regexp_extract_all(f[2], '[^ ]+') AS parents,
       f[3] AS author, make_timestamp(f[4]::BIGINT * 1000000) AS commit_time, f[5] AS subject,
       rtrim(f[6], chr(10)) AS body, f[8] AS diff, regexp_extract_all(f[7], '[^\n]+') AS files
FROM (SELECT *, string_split(ltrim(record, chr(10)), chr(31)) AS f FROM records)
WHERE len(f) IN (7, 8)
  AND regexp_full_match(f[1], '[0-9a-f]{40}')
  AND regexp_full_match(f[4], '[0-9]{1,10}')
