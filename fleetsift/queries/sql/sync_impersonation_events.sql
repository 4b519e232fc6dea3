SELECT
    created_nano, endpoint_id, endpoint_name, event_type, process.victim_product,
    process.parent_name AS parent_process, process.name AS source_process,
    process.user_name AS source_user, 'N/A' AS status,
    created_ms, updated_ms, created_at, updated_at
FROM timed_events
WHERE event_type = 'ImpersonationAttempt' AND endpoint_id IS NOT NULL
    AND process.victim_product IS NOT NULL AND process.parent_name IS NOT NULL
    AND process.name IS NOT NULL AND process.user_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY created_nano ORDER BY seq) = 1
