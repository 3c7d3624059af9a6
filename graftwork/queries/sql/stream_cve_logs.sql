SELECT * FROM load_cve_logs
