SELECT branch, dir, file, config, arch, flavor, value
FROM conf_file_map LEFT JOIN conf_branch_map USING (branch, config)
