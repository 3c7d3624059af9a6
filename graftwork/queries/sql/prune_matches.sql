SELECT id, branch, sha, done, path FROM fixes JOIN settled_commits USING (branch, sha)
