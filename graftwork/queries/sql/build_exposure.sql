WITH per_fix AS (
    SELECT branch, arch, flavor, count(*) FILTER (value = 'y') > 0 AS any_y,
           count(*) FILTER (value = 'm') > 0 AS any_m
    FROM config_impact JOIN fixes USING (id)
    WHERE arch IS NOT NULL AND flavor IS NOT NULL
    GROUP BY branch, arch, flavor, id
)
SELECT branch, arch, flavor, count(*) FILTER (any_y) AS built_in,
       count(*) FILTER (any_m AND NOT any_y) AS as_module,
       count(*) FILTER (NOT any_m AND NOT any_y) AS other
FROM per_fix
GROUP BY branch, arch, flavor
