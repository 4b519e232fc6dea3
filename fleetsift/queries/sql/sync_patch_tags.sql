SELECT t.product_hash, tag, endpoint_id, tag = '#has_patch' AS has_patch,
    a.product_hash IS NOT NULL AS in_catalogue, a.product_name, a.scores.risk_level AS risk_level
FROM (SELECT DISTINCT * FROM (
    SELECT product_hash, unnest(hashtags) AS tag, endpoint_id FROM installed_software
)) t
LEFT JOIN first_rated_applications a ON a.product_hash = t.product_hash
WHERE t.product_hash IS NOT NULL AND tag IS NOT NULL
