SELECT * FROM load_fix_reports
