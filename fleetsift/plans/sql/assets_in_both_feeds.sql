SELECT unified_asset_id, 'Agent, Scanner' AS detected_by, count(*) AS detection_count
FROM {unified_assets}
GROUP BY unified_asset_id
HAVING bool_or(source = 'Agent') AND bool_or(source = 'Scanner')
ORDER BY unified_asset_id
