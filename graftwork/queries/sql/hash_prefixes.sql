SELECT left(full_sha, digits) AS prefix, count(*) AS matches,
       CASE WHEN count(*) = 1 THEN min(full_sha) END AS resolved
FROM (SELECT full_sha, unnest(range(1, 41)) AS digits FROM commits)
GROUP BY prefix
