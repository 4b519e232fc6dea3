SELECT 'incidents' AS log_name, created_nano AS event_key, endpoint_id, event_type AS detail,
    created_at AS event_at
FROM sync_incidents
UNION ALL
SELECT 'asset_events', created_nano, endpoint_id, event_type, created_at FROM sync_asset_events
UNION ALL
SELECT 'impersonation', created_nano, endpoint_id, event_type, created_at
FROM sync_impersonation_events
UNION ALL
SELECT 'tasks', updated_nano, endpoint_id, action_status, updated_at FROM sync_tasks
