SELECT id, sha, branch, ref, potential, coalesce(resolution, c.fixed_by) AS fixed_by, created,
       coalesce(recorded, c.updated) AS updated
FROM cve_fixes c LEFT JOIN last_resolutions USING (id)
