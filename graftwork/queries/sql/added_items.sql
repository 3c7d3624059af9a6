WITH firsts AS (
    SELECT *
    FROM usable_actions ANTI JOIN cve_fixes USING (sha, branch)
    QUALIFY row_number() OVER (PARTITION BY sha, branch ORDER BY doc_seq, line_no) = 1
)
SELECT (SELECT coalesce(max(id), 0) FROM cve_fixes) + row_number() OVER (ORDER BY doc_seq, line_no)
           AS id, *
FROM firsts
