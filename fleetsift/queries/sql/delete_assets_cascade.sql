SELECT * FROM upsert_scanner_findings
WHERE asset_uuid NOT IN (
    SELECT asset_uuid FROM upsert_scanner_assets
    WHERE updated_at < (SELECT max(run_at) FROM scanner_assets))
