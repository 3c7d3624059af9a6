SELECT * FROM cve_actions JOIN branch_versions USING (branch) WHERE ref IS NOT NULL
