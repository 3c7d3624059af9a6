SELECT sha, branch, first(subsys ORDER BY doc_seq, line_no) AS subsys,
       min(doc_seq) AS first_doc_seq, count(DISTINCT doc_seq) AS reports, path
FROM report_candidates JOIN settled_commits USING (sha, branch) ANTI JOIN fixes USING (sha, branch)
GROUP BY sha, branch, path
