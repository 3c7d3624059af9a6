SELECT *
FROM known_keys
WHERE kind = 'sha' AND name NOT IN (SELECT sha FROM prune_fix_ledger)
   OR kind = 'via' AND name NOT IN (SELECT via FROM prune_fix_ledger WHERE via IS NOT NULL)
   OR kind = 'branch' AND name NOT IN (SELECT branch FROM prune_fix_ledger)
