SELECT DISTINCT full_sha, resolved AS target_sha
FROM fixes_trailers JOIN hash_prefixes ON prefix = target AND matches = 1
