SELECT
    patch_id, min(patch_name) AS patch_name,
    count(DISTINCT endpoint_hash) AS endpoints, count(DISTINCT cve) AS cves,
    count(DISTINCT (endpoint_hash, cve)) AS exposures,
    count(DISTINCT (endpoint_hash, cve)) FILTER (severity = 'Critical') AS critical_exposures,
    max(epss) AS max_epss,
    row_number() OVER (ORDER BY critical_exposures DESC, exposures DESC, patch_id) AS position
FROM newest_vulnerabilities LEFT JOIN latest_scores USING (cve)
WHERE patch_id > 0
GROUP BY patch_id
