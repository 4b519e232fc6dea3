SELECT
    day::DATE AS report_date, severity,
    count(*) FILTER (opened_at::DATE = day) AS opened,
    count(*) FILTER (closed_at::DATE = day) AS closed,
    count(*) FILTER (opened_at::DATE <= day) - count(*) FILTER (closed_at::DATE <= day)
        AS open_at_end
FROM exposure_episodes, generate_series(DATE '2023-06-01', DATE '2024-01-31', INTERVAL 1 DAY) d(day)
GROUP BY day, severity
