SELECT branch, coalesce(month, 'all') AS period, count(*) AS mentions,
       count(DISTINCT sha) AS n_commits
FROM (
    SELECT branch, sha, strftime(issued, '%Y-%m') AS month
    FROM report_candidates JOIN landed_docs USING (doc_seq)
)
GROUP BY GROUPING SETS ((branch, month), (branch))
