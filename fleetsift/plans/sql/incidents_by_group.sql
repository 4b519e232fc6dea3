SELECT m.group_id, m.group_name, i.* EXCEPT (detected_ms, seq, run_at)
FROM {incidents} i JOIN {group_members} m ON i.endpoint_hash = m.endpoint_hash
