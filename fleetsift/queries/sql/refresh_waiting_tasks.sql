WITH stored_tasks AS (
    SELECT * FROM sync_tasks
    WHERE updated_nano < epoch_ns(TIMESTAMP '2024-01-28')
    QUALIFY updated_nano = max(updated_nano) OVER (PARTITION BY created_nano)
), updates AS (
    SELECT * FROM sync_tasks
    WHERE updated_nano > epoch_ns(TIMESTAMP '2024-01-24')
        AND updated_nano < epoch_ns(TIMESTAMP '2024-01-31')
        AND automation_id IN (
            SELECT automation_id FROM stored_tasks
            WHERE action_status = 'Waiting' AND created_at > TIMESTAMP '2024-01-24')
    QUALIFY updated_nano = max(updated_nano) OVER (PARTITION BY created_nano)
)
SELECT * FROM stored_tasks ANTI JOIN updates USING (created_nano)
UNION ALL
SELECT u.* REPLACE (s.endpoint_id AS endpoint_id, s.task_id AS task_id,
    s.automation_id AS automation_id, s.created_ms AS created_ms, s.created_at AS created_at)
FROM stored_tasks s JOIN updates u ON s.created_nano = u.created_nano
