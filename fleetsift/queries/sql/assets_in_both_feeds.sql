SELECT unified_asset_id, string_agg(DISTINCT source, ', ' ORDER BY source) AS detected_by,
    count(*) AS detection_count
FROM unified_assets
GROUP BY unified_asset_id
HAVING count(DISTINCT source) > 1
