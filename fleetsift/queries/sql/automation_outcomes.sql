SELECT
    automation_id, count(*) AS tasks, count(DISTINCT endpoint_id) AS endpoints,
    count(*) FILTER (action_status = 'Succeeded') AS succeeded,
    count(*) FILTER (action_status = 'Failed') AS failed,
    count(*) FILTER (action_status = 'Waiting') AS waiting,
    tasks - succeeded - failed - waiting AS other,
    succeeded / nullif(succeeded + failed, 0) AS success_rate,
    avg((updated_ms - created_ms) / 60000) FILTER (action_status = 'Succeeded') AS mean_minutes,
    first(message ORDER BY alike DESC, message) FILTER (action_status = 'Failed' AND message <> '')
        AS top_failure
FROM (
    SELECT *, count(*) OVER (PARTITION BY automation_id, action_status, message) AS alike
    FROM task_states
)
GROUP BY automation_id
