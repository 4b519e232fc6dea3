SELECT DISTINCT m.group_id, m.endpoint_id, g.group_name, e.endpoint_name, e.endpoint_hash
FROM endpoint_groups m
JOIN sync_groups g USING (group_id)
JOIN sync_endpoints e USING (endpoint_id)
