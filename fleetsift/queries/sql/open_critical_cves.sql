SELECT cve, vulnerability_name, cvss, hostname, count(DISTINCT asset_uuid) AS affected_assets
FROM upsert_scanner_findings JOIN upsert_scanner_assets USING (asset_uuid)
WHERE severity = '4' AND state = 'OPEN' AND cve <> 'N/A'
GROUP BY ALL
