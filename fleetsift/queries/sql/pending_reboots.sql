SELECT
    e.endpoint_id, e.endpoint_name AS hostname, min(t.updated_at) AS pending_reboot_since,
    DATE '2024-01-31' - min(t.updated_at)::DATE AS days_pending
FROM task_states t JOIN sync_endpoints e USING (endpoint_id)
WHERE action_status = 'PendingReboot'
GROUP BY ALL
