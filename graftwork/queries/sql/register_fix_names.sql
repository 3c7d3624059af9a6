WITH shown AS (
    SELECT 'subsys' AS kind, subsys AS name, [doc_seq, -1, 0] AS place FROM report_subsystems
    UNION ALL SELECT 'sha', sha, [doc_seq, line_no, 0] FROM report_blocks WHERE is_head
    UNION ALL SELECT 'branch', branch, [doc_seq, line_no, 0] FROM report_candidates
    UNION ALL SELECT 'via', via, [doc_seq, line_no, 1] FROM report_candidates
)
SELECT kind, name,
       (SELECT coalesce(max(key_id), 0) FROM known_keys) + row_number() OVER (ORDER BY min(place))
           AS key_id
FROM shown ANTI JOIN known_keys USING (kind, name)
WHERE name IS NOT NULL
GROUP BY kind, name
