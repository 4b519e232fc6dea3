SELECT v.*
FROM normalize_active_vulns v
JOIN count_checks c ON c.endpoint_hash = v.endpoint_hash AND c.stored_run_at = v.run_at
WHERE c.feed = 'vulnerabilities' AND c.is_last
