WITH matched AS (
    SELECT *,
           regexp_extract(
               line,
               '^[\t-\r\x85\pZ]+Considered for ([^\t-\r\x85\pZ]+)(?: (?:via|as fix for) (.+))?$',
               ['branch', 'via']
           ) AS parts
    FROM report_blocks JOIN report_subsystems USING (doc_seq)
)
SELECT doc_seq, line_no, subsys, sha, parts.branch AS branch, nullif(parts.via, '') AS via
FROM matched
WHERE parts.branch <> ''
