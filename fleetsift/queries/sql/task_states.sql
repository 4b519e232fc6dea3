SELECT *, count(*) OVER (PARTITION BY created_nano) AS versions
FROM sync_tasks
QUALIFY updated_nano = max(updated_nano) OVER (PARTITION BY created_nano)
