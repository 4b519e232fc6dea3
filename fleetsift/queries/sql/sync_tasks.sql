SELECT * EXCLUDE (seq, run_at)
FROM task_deliveries
QUALIFY row_number() OVER (PARTITION BY updated_nano ORDER BY seq) = 1
