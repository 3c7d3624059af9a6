SELECT id,
       row_number() OVER (
           PARTITION BY id
           ORDER BY file_no, arch NULLS FIRST, flavor NULLS FIRST, value NULLS FIRST,
                    config NULLS FIRST
       ) AS row_no,
       file_no, arch, flavor, config, value,
       arch || '/' || flavor || ':' || config || '=' || value AS label
FROM resolved_pending
JOIN touched_files USING (full_sha)
JOIN flatten_config_map USING (branch, dir, file)
