SELECT item_id AS id, arg_max(fixed_by, seq) AS resolution, arg_max(recorded, seq) AS recorded
FROM cve_resolutions
GROUP BY item_id
