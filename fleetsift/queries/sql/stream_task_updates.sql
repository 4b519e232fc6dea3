SELECT created_nano, updated_nano, task_id, endpoint_id, automation_id, task_type, action_status,
    message, updated_at, versions
FROM task_states
