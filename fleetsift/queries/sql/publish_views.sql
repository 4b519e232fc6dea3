SELECT 'groups_with_all_assets' AS view_name, count(*) AS row_count,
    count(DISTINCT endpoint_id) AS host_count
FROM groups_with_all_assets
UNION ALL SELECT 'incidents_enriched', count(*), count(DISTINCT endpoint_id)
FROM incidents_enriched
UNION ALL SELECT 'mitigation_hours', count(*), count(DISTINCT endpoint_id)
FROM mitigation_hours
UNION ALL SELECT 'mitigated_and_active', count(*), count(DISTINCT endpoint_id)
FROM mitigated_and_active
UNION ALL SELECT 'detected_mitigated_active', count(*), count(DISTINCT endpoint_id)
FROM detected_mitigated_active
UNION ALL SELECT 'incidents_by_group', count(*), count(DISTINCT endpoint_id)
FROM incidents_by_group
UNION ALL SELECT 'pending_reboots', count(*), count(DISTINCT endpoint_id)
FROM pending_reboots
UNION ALL SELECT 'unified_assets', count(*), count(DISTINCT hostname)
FROM unified_assets
UNION ALL SELECT 'security_gap', count(*), count(DISTINCT hostname)
FROM security_gap
UNION ALL SELECT 'no_cve_by_severity', count(*), NULL
FROM no_cve_by_severity
UNION ALL SELECT 'mitigation_evolution', count(*), NULL
FROM mitigation_evolution
