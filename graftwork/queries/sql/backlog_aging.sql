SELECT CASE grouping(branch, subsys) WHEN 0 THEN 'subsys' WHEN 1 THEN 'branch' ELSE 'all' END
           AS level,
       branch, subsys, count(*) AS todo, count(*) FILTER (age < 180) AS under_180,
       count(*) FILTER (age >= 180 AND age < 365) AS under_365,
       count(*) FILTER (age >= 365) AS older, first(id ORDER BY created, id) AS oldest_id,
       max(age)::INTEGER AS oldest_days
FROM (SELECT *, DATE '2026-01-01' - created::DATE AS age FROM fixes WHERE NOT done)
GROUP BY ROLLUP (branch, subsys)
HAVING count(*) > 0
