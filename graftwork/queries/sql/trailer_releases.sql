SELECT t.full_sha, line_no, line, target, resolved AS target_sha,
       coalesce(r.release, 'SHA ' || target || ' not known') AS release
FROM fixes_trailers t
LEFT JOIN hash_prefixes ON prefix = target
LEFT JOIN containing_release r ON r.full_sha = resolved
