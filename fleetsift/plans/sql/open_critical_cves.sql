SELECT cve, vulnerability_name, cvss, a.hostname, count(DISTINCT asset_uuid) AS affected_assets
FROM {stored_scanner_findings} JOIN {stored_scanner_assets} a USING (asset_uuid)
WHERE severity = '4' AND state = 'OPEN' AND cve <> 'N/A'
GROUP BY ALL
ORDER BY cvss DESC NULLS FIRST, affected_assets DESC, cve, hostname
