SELECT
    endpoint_hash, cve, product_name, severity, created_at,
    DATE '2024-01-31' - created_at::DATE AS age_days,
    CASE WHEN patch_id > 0 THEN DATE '2024-01-31' - patch_released_at::DATE END AS patch_age_days
FROM newest_vulnerabilities
