SELECT * EXCLUDE (seq, run_at)
FROM incident_deliveries
QUALIFY row_number() OVER (PARTITION BY created_nano ORDER BY seq) = 1
