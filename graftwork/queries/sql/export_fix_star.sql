SELECT id, h.key_id AS sha_id, done::INTEGER AS done, s.key_id AS subsys_id, b.key_id AS branch_id,
       v.key_id AS via_id, created, updated
FROM fixes
JOIN known_keys h ON h.kind = 'sha' AND h.name = sha
JOIN known_keys s ON s.kind = 'subsys' AND s.name = subsys
JOIN known_keys b ON b.kind = 'branch' AND b.name = branch
LEFT JOIN known_keys v ON v.kind = 'via' AND v.name = via
