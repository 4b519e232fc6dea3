SELECT feed, endpoint_hash, count_before AS stored_count, source_count
FROM count_checks
WHERE count_before <> source_count
    AND run_at = if(feed = 'patches',
        (SELECT max(run_at) FROM patch_pages), (SELECT max(run_at) FROM vulnerability_pages))
