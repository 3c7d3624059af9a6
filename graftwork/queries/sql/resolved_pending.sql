SELECT p.*, resolved AS full_sha
FROM pending_fixes p JOIN hash_prefixes ON prefix = sha AND matches = 1
