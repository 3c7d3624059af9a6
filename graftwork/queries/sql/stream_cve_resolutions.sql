SELECT * FROM record_cve_fixes
