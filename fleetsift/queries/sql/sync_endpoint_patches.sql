SELECT p.*
FROM normalize_patch_buckets p
JOIN count_checks c ON c.endpoint_hash = p.endpoint_hash AND c.stored_run_at = p.run_at
WHERE c.feed = 'patches' AND c.is_last
