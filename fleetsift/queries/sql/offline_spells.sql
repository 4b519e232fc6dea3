WITH known AS (
    SELECT *,
        count(*) FILTER (alive) OVER polls AS live_polls_so_far,
        lead(run_at) OVER polls AS next_run_at
    FROM endpoint_status_history
    WHERE alive IS NOT NULL
    WINDOW polls AS (PARTITION BY endpoint_id ORDER BY run_at)
)
SELECT
    endpoint_id, min(run_at) AS first_run_at, max(run_at) AS last_run_at, count(*) AS runs,
    last(last_contact_at ORDER BY run_at) AS last_contact_at,
    last(next_run_at ORDER BY run_at) AS back_at
FROM known
WHERE NOT alive
GROUP BY endpoint_id, live_polls_so_far
