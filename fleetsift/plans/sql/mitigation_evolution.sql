SELECT snapshot_date, group_name, mitigation_percentage
FROM {mitigation_history}
ORDER BY snapshot_date, group_name
