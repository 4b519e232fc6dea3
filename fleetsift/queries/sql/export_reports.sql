WITH lines AS (
    SELECT 'endpoints' AS report, endpoint_name FROM sync_endpoints
    UNION ALL SELECT 'patch_counts', endpoint_name FROM sync_endpoints
    UNION ALL SELECT 'group_members', endpoint_name FROM sync_group_members
    UNION ALL SELECT 'tasks', endpoint_name FROM sync_tasks
    UNION ALL SELECT 'patches', endpoint_name FROM sync_endpoint_patches
    UNION ALL SELECT 'incidents', endpoint_name FROM incident_deliveries
    UNION ALL SELECT 'incidents_clean', endpoint_name FROM clean_incident_report
    UNION ALL SELECT 'mitigation_time', endpoint_name FROM mitigation_time_report
    UNION ALL SELECT 'vulnerabilities', endpoint_name FROM newest_vulnerabilities
    UNION ALL SELECT 'vulnerabilities_clean', endpoint_name FROM clean_vulnerability_report
)
SELECT report_name, count(report) AS row_count, count(DISTINCT endpoint_name) AS host_names,
    count(report) - count(endpoint_name) AS nameless_rows
FROM unnest([
    'endpoints', 'patch_counts', 'group_members', 'tasks', 'patches', 'incidents',
    'incidents_clean', 'mitigation_time', 'vulnerabilities', 'vulnerabilities_clean'
]) names(report_name)
LEFT JOIN lines ON report = report_name
GROUP BY report_name
