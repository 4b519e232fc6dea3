SELECT endpoint_id, endpoint_hash, group_name FROM sync_group_members
UNION ALL
SELECT endpoint_id, endpoint_hash, 'All Assets' FROM sync_endpoints
