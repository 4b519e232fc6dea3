SELECT
    l.risk_level,
    count(a.product_hash) AS app_count,
    count(*) FILTER (a.product_hash IN (FROM patchable_installations)) AS with_patch_count
FROM (VALUES ('Low'), ('Medium'), ('High')) l(risk_level)
LEFT JOIN first_rated_applications a ON contains(a.scores.risk_level, l.risk_level)
GROUP BY l.risk_level
