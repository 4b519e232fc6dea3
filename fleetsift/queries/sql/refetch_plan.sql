WITH fetched AS (
    SELECT 'vulnerabilities' AS feed, run_at, endpoint_hash, seq, page_offset, total_count,
        len(records) AS n
    FROM vulnerability_pages
    UNION ALL
    SELECT 'patches', run_at, endpoint_hash, seq, page_offset, total_count, len(patch_buckets)
    FROM patch_pages
), good AS (
    SELECT * FROM fetched WHERE total_count IS NOT NULL
    QUALIFY seq = max(seq) OVER (PARTITION BY feed, run_at, endpoint_hash, page_offset)
), expected AS (
    SELECT feed, run_at, endpoint_hash, true AS asked FROM fetched
    UNION ALL
    SELECT feed, run_at, endpoint_hash, false
    FROM agent_endpoints JOIN (SELECT DISTINCT feed, run_at FROM fetched) USING (run_at)
    WHERE endpoint_hash IS NOT NULL
), uncovered AS (
    SELECT feed, run_at, endpoint_hash, unnest(range(total_count)) AS place
    FROM good WHERE page_offset = 0
    EXCEPT
    SELECT feed, run_at, endpoint_hash, unnest(range(page_offset, page_offset + n)) FROM good
)
SELECT feed, run_at, endpoint_hash, 0::BIGINT AS from_offset, NULL::BIGINT AS missing_records,
    if(bool_or(asked), 'no_answer', 'not_asked') AS reason
FROM expected ANTI JOIN (FROM good WHERE page_offset = 0) USING (feed, run_at, endpoint_hash)
GROUP BY feed, run_at, endpoint_hash
UNION ALL
SELECT feed, run_at, endpoint_hash, min(place), count(*), 'gap'
FROM (
    SELECT *, place - row_number() OVER (PARTITION BY feed, run_at, endpoint_hash ORDER BY place)
        AS stretch
    FROM uncovered
)
GROUP BY feed, run_at, endpoint_hash, stretch
