-- Every count comparison, poll by poll, with the poll whose rows are stored after it.
WITH RECURSIVE first_pages AS (
    SELECT 'vulnerabilities' AS feed, endpoint_hash, run_at, total_count
    FROM vulnerability_answer_pages WHERE page_offset = 0
    UNION ALL
    SELECT 'patches', endpoint_hash, run_at, total_count
    FROM patch_answer_pages WHERE page_offset = 0
), sizes AS (
    SELECT 'vulnerabilities' AS feed, endpoint_hash, run_at, count(*) AS size
    FROM normalize_active_vulns GROUP BY ALL
    UNION ALL
    SELECT 'patches', endpoint_hash, run_at, count(*) FROM normalize_patch_buckets GROUP BY ALL
), checked AS (
    SELECT feed, endpoint_hash, run_at, total_count, coalesce(size, 0) AS size,
        row_number() OVER (PARTITION BY feed, endpoint_hash ORDER BY run_at) AS step
    FROM first_pages
    LEFT JOIN sizes USING (feed, endpoint_hash, run_at)
    SEMI JOIN agent_endpoints USING (endpoint_hash, run_at)
), replay AS (
    SELECT feed, endpoint_hash, 0::BIGINT AS step, NULL::TIMESTAMP AS run_at,
        NULL::BIGINT AS source_count, NULL::BIGINT AS count_before, 0::BIGINT AS count_after,
        NULL::TIMESTAMP AS stored_run_at
    FROM checked WHERE step = 1
    UNION ALL
    SELECT c.feed, c.endpoint_hash, c.step, c.run_at, c.total_count, r.count_after,
        if(c.total_count = r.count_after, r.count_after, c.size),
        if(c.total_count = r.count_after, r.stored_run_at, c.run_at)
    FROM replay r
    JOIN checked c ON c.feed = r.feed AND c.endpoint_hash = r.endpoint_hash AND c.step = r.step + 1
)
SELECT *, step = max(step) OVER (PARTITION BY feed, endpoint_hash) AS is_last
FROM replay
WHERE step > 0
