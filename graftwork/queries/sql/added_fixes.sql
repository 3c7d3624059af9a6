WITH firsts AS (
    SELECT *
    FROM report_candidates ANTI JOIN fixes USING (sha, branch)
    QUALIFY row_number() OVER (PARTITION BY sha, branch ORDER BY doc_seq, line_no) = 1
)
SELECT (SELECT coalesce(max(id), 0) FROM fixes) + row_number() OVER (ORDER BY doc_seq, line_no)
           AS id, *
FROM firsts
