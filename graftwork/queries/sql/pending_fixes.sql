SELECT id, subsys, branch, sha, via FROM fixes WHERE NOT done
