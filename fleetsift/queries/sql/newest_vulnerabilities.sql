SELECT * FROM vulnerability_records WHERE run_at = (SELECT max(run_at) FROM vulnerability_pages)
