SELECT
    group_name, month, severity, count(*) AS mitigations, count(DISTINCT endpoint_id) AS endpoints,
    avg(hours) AS mean_hours, median(hours) AS median_hours
FROM monthly_mitigations
JOIN (SELECT DISTINCT endpoint_id, group_name FROM groups_with_all_assets) USING (endpoint_id)
WHERE group_name IS NOT NULL
GROUP BY group_name, ROLLUP (month, severity)
HAVING month IS NOT NULL OR grouping(month) = 1
