SELECT id, sha, branch, subsys, via, f.done OR accepted IS NOT NULL AS done, created,
       CASE WHEN f.done THEN f.updated ELSE coalesce(accepted, f.updated) END AS updated
FROM fixes f LEFT JOIN first_acceptances USING (id)
