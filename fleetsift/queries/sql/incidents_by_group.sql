SELECT m.group_id, m.group_name, i.* EXCLUDE (detected_ms)
FROM sync_incidents i JOIN sync_group_members m ON i.endpoint_hash = m.endpoint_hash
