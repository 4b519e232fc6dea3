SELECT endpoint_id, endpoint_hash, group_name FROM {group_members}
UNION ALL
SELECT endpoint_id, endpoint_hash, 'All Assets' FROM {endpoints}
