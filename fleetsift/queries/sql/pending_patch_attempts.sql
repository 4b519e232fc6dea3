WITH pending AS (
    SELECT DISTINCT endpoint_hash, patch_name FROM normalize_patch_buckets
    WHERE run_at = (SELECT max(run_at) FROM patch_pages)
), tried AS (
    SELECT *, count(*) FILTER (action_status = 'Succeeded') OVER (
        PARTITION BY endpoint_hash, patch_name ORDER BY created_nano DESC) AS later_successes
    FROM task_states
    WHERE endpoint_hash <> '' AND patch_name <> ''
)
SELECT p.endpoint_hash, p.patch_name, count(created_nano) AS attempts,
    count(*) FILTER (action_status = 'Failed') AS failures,
    count(*) FILTER (action_status = 'Failed' AND later_successes = 0) AS failures_since_success,
    first(created_at ORDER BY created_nano) AS first_tried_at,
    last(action_status ORDER BY created_nano) AS last_status,
    last(message ORDER BY created_nano) AS last_message,
    last(updated_at ORDER BY created_nano) AS last_updated_at,
    (SELECT count(DISTINCT o.endpoint_hash) FROM tried o
        WHERE o.patch_name = p.patch_name AND o.endpoint_hash <> p.endpoint_hash
            AND o.action_status = 'Succeeded') AS succeeded_elsewhere
FROM pending p LEFT JOIN tried t USING (endpoint_hash, patch_name)
GROUP BY p.endpoint_hash, p.patch_name
