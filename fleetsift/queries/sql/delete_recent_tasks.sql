WITH recent AS (
    SELECT * FROM sync_tasks WHERE created_at > TIMESTAMP '2024-01-24'
), busiest AS (
    SELECT automation_id FROM recent
    WHERE action_status = 'Waiting' AND automation_id IS NOT NULL
    GROUP BY automation_id
    ORDER BY count(*) DESC, automation_id
    LIMIT 1
)
SELECT * FROM sync_tasks
WHERE updated_nano NOT IN (
    SELECT updated_nano FROM recent
    WHERE action_status = 'Waiting' OR automation_id IN (FROM busiest))
