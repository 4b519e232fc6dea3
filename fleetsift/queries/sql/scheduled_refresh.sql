SELECT 'endpoints' AS table_name, count(*) AS row_count,
    count(DISTINCT endpoint_hash) AS endpoint_count
FROM sync_endpoints
UNION ALL
SELECT 'endpoint_status', count(*), count(DISTINCT endpoint_hash) FROM endpoint_status_history
UNION ALL
SELECT 'groups', count(*), NULL FROM sync_groups
UNION ALL
SELECT 'group_members', count(*), count(DISTINCT endpoint_hash) FROM sync_group_members
UNION ALL
SELECT 'endpoint_patches', count(*), count(DISTINCT endpoint_hash) FROM sync_endpoint_patches
UNION ALL
SELECT 'apps', count(*), NULL FROM sync_applications
UNION ALL
SELECT 'tasks', count(*), count(DISTINCT endpoint_hash) FROM refresh_waiting_tasks
