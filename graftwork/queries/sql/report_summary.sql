SELECT doc_seq, subsys, separator_line,
       (SELECT count(*) FROM report_blocks b WHERE b.doc_seq = r.doc_seq AND is_head) AS blocks,
       (SELECT count(*) FROM report_candidates c WHERE c.doc_seq = r.doc_seq) AS candidates,
       (SELECT count(*) FROM added_fixes a WHERE a.doc_seq = r.doc_seq) AS added
FROM report_subsystems r
