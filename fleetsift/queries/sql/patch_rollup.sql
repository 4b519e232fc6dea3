SELECT
    endpoint_hash, patch_name,
    max(coalesce(list_position(['Low', 'Medium', 'High', 'Critical'], severity), 0))::BIGINT
        AS severity_rank,
    max(patch_id) AS patch_id, max(patch_released_at) AS released_at, count(*) AS record_count,
    string_agg(DISTINCT cve, ',' ORDER BY cve) AS cves,
    row_number() OVER (PARTITION BY endpoint_hash ORDER BY severity_rank DESC, patch_name)
        AS install_order
FROM newest_vulnerabilities
WHERE patch_id > 0 AND patch_name IS NOT NULL
GROUP BY endpoint_hash, patch_name
