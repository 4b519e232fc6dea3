SELECT * EXCLUDE (run_at) FROM staged_scanner_history
WHERE run_at = (SELECT max(run_at) FROM scanner_assets)
