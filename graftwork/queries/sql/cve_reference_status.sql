WITH scores AS (
    SELECT ref,
           try_cast(
               regexp_extract(string_split(line, ' with CVSS')[-1], '^ ([0-9]+(?:\.[0-9]+)?)', 1)
               AS DOUBLE
           ) AS cvss
    FROM log_headers
    QUALIFY row_number() OVER (PARTITION BY ref ORDER BY doc_seq DESC, line_no DESC) = 1
)
SELECT ref, count(*) AS n_items, count(fixed_by) AS n_fixed,
       count(*) FILTER (fixed_by IS NULL AND NOT potential) AS open_certain,
       count(*) FILTER (fixed_by IS NULL AND potential) AS open_potential,
       coalesce(list_sort(list(DISTINCT branch) FILTER (fixed_by IS NULL)), []) AS open_branches,
       cvss
FROM cve_fixes LEFT JOIN scores USING (ref)
GROUP BY ref, cvss
