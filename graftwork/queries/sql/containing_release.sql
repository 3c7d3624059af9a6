SELECT full_sha, coalesce(first(tag ORDER BY tag_time, tag), 'no tag yet') AS release
FROM commits LEFT JOIN tag_contents USING (full_sha)
GROUP BY full_sha
