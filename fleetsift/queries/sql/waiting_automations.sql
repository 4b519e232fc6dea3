SELECT automation_id, count(*) AS waiting_rows
FROM task_states
WHERE action_status = 'Waiting' AND created_at > TIMESTAMP '2024-01-24'
    AND automation_id IS NOT NULL
GROUP BY automation_id
