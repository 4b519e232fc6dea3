SELECT
    e.endpoint_id, e.endpoint_name,
    concat('AllAssets|', string_agg(m.group_name, '|' ORDER BY m.group_name)) AS group_label,
    count(m.group_id) AS group_count
FROM sync_endpoints e LEFT JOIN sync_group_members m USING (endpoint_id)
GROUP BY ALL
