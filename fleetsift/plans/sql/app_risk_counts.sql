SELECT stack(
    3,
    'Low', count_if(low), count_if(low AND has_patch),
    'Medium', count_if(medium), count_if(medium AND has_patch),
    'High', count_if(high), count_if(high AND has_patch)
) AS (risk_level, app_count, with_patch_count)
FROM (
    SELECT
        product_hash, contains(risk_level, 'Low') AS low, contains(risk_level, 'Medium') AS medium,
        contains(risk_level, 'High') AS high
    FROM {catalogue}
)
LEFT JOIN (SELECT DISTINCT product_hash, has_patch FROM {patch_tags} WHERE has_patch)
USING (product_hash)
