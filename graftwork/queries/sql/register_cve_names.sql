WITH shown AS (
    SELECT 'ref' AS kind, ref AS name, [0, doc_seq, line_no, 0] AS place FROM log_headers
    UNION ALL SELECT 'cve_branch', branch, [0, doc_seq, line_no, 0] FROM usable_actions
    UNION ALL SELECT 'upstream_sha', sha, [0, doc_seq, line_no, 1] FROM usable_actions
    UNION ALL SELECT 'local_sha', fixed_by, [1, seq, 0, 0] FROM cve_resolutions
)
SELECT kind, name,
       (SELECT coalesce(max(key_id), 0) FROM known_keys) + row_number() OVER (ORDER BY min(place))
           AS key_id
FROM shown ANTI JOIN known_keys USING (kind, name)
GROUP BY kind, name
