SELECT branch, path, row_number() OVER (PARTITION BY branch ORDER BY count(*) DESC, path) AS row_no,
       count(*) AS todo, min(id) AS first_id
FROM pending_touches
GROUP BY branch, path
QUALIFY row_no <= 10
