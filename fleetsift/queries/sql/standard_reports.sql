SELECT 'top_vulnerable_assets' AS report_name, asset_uuid AS item, hostname,
    NULL::VARCHAR AS vulnerability_name, finding_count AS item_count,
    NULL::BIGINT AS with_patch_count, avg_cvss AS score
FROM top_vulnerable_assets
UNION ALL
SELECT 'severity_summary', severity, NULL, NULL, finding_count, NULL, avg_cvss FROM severity_summary
UNION ALL
SELECT 'assets_in_both_feeds', unified_asset_id, NULL, NULL, detection_count, NULL, NULL
FROM assets_in_both_feeds
UNION ALL
SELECT 'open_critical_cves', cve, hostname, vulnerability_name, affected_assets, NULL, cvss
FROM open_critical_cves
UNION ALL
SELECT 'app_risk_counts', risk_level, NULL, NULL, app_count, with_patch_count, NULL
FROM app_risk_counts
