SELECT 'assets' AS measure, count(*) AS row_count FROM upsert_scanner_assets
UNION ALL SELECT 'findings', count(*) FROM upsert_scanner_findings
UNION ALL SELECT 'unified_agent', count(*) FROM unified_assets WHERE source = 'Agent'
UNION ALL SELECT 'unified_scanner', count(*) FROM unified_assets WHERE source = 'Scanner'
