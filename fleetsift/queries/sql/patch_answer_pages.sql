SELECT * FROM patch_pages
WHERE total_count IS NOT NULL
QUALIFY seq = max(seq) OVER (PARTITION BY endpoint_hash, run_at, page_offset)
    AND bool_or(page_offset = 0) OVER (PARTITION BY endpoint_hash, run_at)
