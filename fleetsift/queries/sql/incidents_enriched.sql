SELECT *,
    CASE WHEN base_score <= 3.9 THEN 'Low' WHEN base_score <= 6.9 THEN 'Medium'
        WHEN base_score <= 8.9 THEN 'High' ELSE 'Critical' END AS severity_band
FROM sync_incidents
