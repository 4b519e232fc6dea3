SELECT source, count(*) AS asset_count FROM unified_assets GROUP BY source
