-- Every valid task version, repeats included.
SELECT
    seq, run_at, updated_nano, created_nano, task_id, endpoint_id,
    coalesce(endpoint_hash, '') AS endpoint_hash,
    coalesce(endpoint_name, '') AS endpoint_name,
    coalesce(endpoint_status, '') AS endpoint_status,
    automation_id,
    coalesce(automation_name, '') AS automation_name,
    coalesce(team_name, '') AS team_name,
    coalesce(run_sequence, '') AS run_sequence,
    coalesce(task_user.first_name || ' ' || task_user.last_name, '') AS user_name,
    coalesce(task_type, '') AS task_type,
    coalesce(publisher_name, '') AS publisher_name,
    coalesce(if(contains(task_type, 'ApplyPublisherOperatingSystemVersionsPatchs'),
        os_name, product_name), '') AS product,
    coalesce(patch.name, '') AS patch_name,
    if(patch.name IS NULL, '', coalesce(patch.file_name, '')) AS patch_file_name,
    if(patch.name IS NULL, '', coalesce(
        replace(translate(patch.description, ',"' || chr(13), ' '), chr(10), '>>'), ''))
        AS patch_description,
    if(patch.name IS NULL, updated_ms, coalesce(patch.release_date, updated_ms))
        AS patch_release_date,
    '' AS package_file_name,
    coalesce(CASE WHEN contains(task_type, 'RunScript') THEN task_status
        WHEN contains(task_type, 'ActivateAgent') THEN task_type
        WHEN package.message IS NOT NULL THEN package.status END, '') AS action_status,
    coalesce(CASE WHEN regexp_matches(task_type, 'RunScript|ActivateAgent') THEN NULL
        WHEN package.status IS NOT NULL
        THEN replace(translate(package.message, '"' || chr(13), ''), chr(10), '>>') END, '')
        AS message,
    created_ms, updated_ms,
    CASE WHEN created_ms BETWEEN -62135596800000 AND 253402300799999
        THEN epoch_ms(created_ms) END AS created_at,
    CASE WHEN updated_ms BETWEEN -62135596800000 AND 253402300799999
        THEN epoch_ms(updated_ms) END AS updated_at
FROM task_events
WHERE task_id IS NOT NULL AND endpoint_id IS NOT NULL
