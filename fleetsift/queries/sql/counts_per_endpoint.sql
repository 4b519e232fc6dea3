SELECT 'vulnerabilities' AS feed, endpoint_hash, count(*) AS stored_count
FROM sync_active_vulnerabilities GROUP BY ALL
UNION ALL
SELECT 'patches', endpoint_hash, count(*) FROM sync_endpoint_patches GROUP BY ALL
