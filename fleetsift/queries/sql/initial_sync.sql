SELECT 'endpoints' AS table_name, count(*) AS row_count,
    count(DISTINCT endpoint_hash) AS endpoint_count
FROM sync_endpoints
UNION ALL
SELECT 'groups', count(*), NULL FROM sync_groups
UNION ALL
SELECT 'group_members', count(*), count(DISTINCT endpoint_hash) FROM sync_group_members
UNION ALL
SELECT 'apps', count(*), NULL FROM sync_applications
UNION ALL
SELECT 'incidents', count(*), count(DISTINCT endpoint_hash) FROM sync_incidents
WHERE created_nano > epoch_ns(TIMESTAMP '2023-07-31')
    AND created_nano < epoch_ns(TIMESTAMP '2024-01-31')
UNION ALL
SELECT 'tasks', count(*), count(DISTINCT endpoint_hash) FROM sync_tasks
WHERE updated_nano > epoch_ns(TIMESTAMP '2023-07-31')
    AND updated_nano < epoch_ns(TIMESTAMP '2024-01-31')
UNION ALL
SELECT 'active_vulnerabilities', count(*), count(DISTINCT endpoint_hash)
FROM newest_vulnerabilities SEMI JOIN sync_endpoints USING (endpoint_hash)
UNION ALL
SELECT 'endpoint_patches', count(*), count(DISTINCT endpoint_hash)
FROM normalize_patch_buckets SEMI JOIN sync_endpoints USING (endpoint_hash)
WHERE run_at = (SELECT max(run_at) FROM patch_pages)
