SELECT * FROM fixes ANTI JOIN settled_commits USING (branch, sha)
