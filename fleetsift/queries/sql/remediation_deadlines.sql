WITH judged AS (
    SELECT *,
        CASE severity WHEN 'Critical' THEN 7 WHEN 'High' THEN 14 WHEN 'Medium' THEN 30 ELSE 90 END
            ::BIGINT AS deadline_days,
        epoch_ms(coalesce(closed_at, TIMESTAMP '2024-01-31')) - epoch_ms(opened_at)
            - deadline_days * 86400000 AS ms_late
    FROM exposure_episodes
    WHERE opened_at IS NOT NULL
)
SELECT group_name, date_trunc('month', opened_at)::DATE AS month, severity, deadline_days,
    count(*) AS exposures,
    count(closed_at) FILTER (ms_late > 0) AS closed_late,
    count(*) FILTER (ms_late > 0 AND closed_at IS NULL) AS open_late,
    count(DISTINCT endpoint_id) FILTER (ms_late > 0) AS late_endpoints,
    count(*) FILTER (ms_late > 0) / count(*) AS late_share,
    avg(ms_late / 86400000) FILTER (ms_late > 0) AS mean_days_late,
    max(ms_late / 86400000) FILTER (ms_late > 0) AS max_days_late
FROM judged
JOIN (SELECT DISTINCT endpoint_id, group_name FROM groups_with_all_assets) USING (endpoint_id)
WHERE group_name IS NOT NULL
GROUP BY ALL
