SELECT kind, issued::DATE AS issue_date, count(*) AS n_files, count(*) - count(text) AS n_failed,
       count(*) FILTER (text = '') AS n_empty, coalesce(sum(strlen(text)), 0)::BIGINT AS n_bytes
FROM landed_docs
GROUP BY kind, issue_date
