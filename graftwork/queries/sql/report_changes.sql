WITH comparisons AS (
    SELECT doc_seq, subsys,
           lag(doc_seq) OVER (PARTITION BY subsys ORDER BY issued, doc_seq) AS previous_doc_seq
    FROM report_subsystems JOIN landed_docs USING (doc_seq)
    WHERE subsys IS NOT NULL AND separator_line IS NOT NULL
    QUALIFY previous_doc_seq IS NOT NULL
), later AS (
    SELECT p.doc_seq, sha, branch, p.subsys, previous_doc_seq
    FROM comparisons p JOIN report_candidates c ON c.doc_seq = p.doc_seq
), earlier AS (
    SELECT p.doc_seq, sha, branch, p.subsys, previous_doc_seq
    FROM comparisons p JOIN report_candidates c ON c.doc_seq = p.previous_doc_seq
)
SELECT *, 'added' AS change FROM (SELECT * FROM later EXCEPT SELECT * FROM earlier)
UNION ALL
SELECT *, 'withdrawn' FROM (SELECT * FROM earlier EXCEPT SELECT * FROM later)
