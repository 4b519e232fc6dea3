WITH hosts AS (
    SELECT endpoint_id, upper(split_part(endpoint_name, '.', 1)) AS host FROM sync_endpoints
)
SELECT
    time_bucket(INTERVAL 4 HOUR, created_at) AS window_start,
    CASE WHEN host LIKE '%KORVAL%' THEN 'KORVAL' WHEN host LIKE '%MEZTIN%' THEN 'MEZTIN'
        WHEN host LIKE '%OLDRUN%' THEN 'OLDRUN' WHEN host LIKE '%VESPIK%' THEN 'VESPIK'
        ELSE 'OTROS' END AS group_name,
    count(*) FILTER (event_type = 'DetectedVulnerability') AS detections,
    count(*) FILTER (event_type = 'MitigatedVulnerability') AS mitigations,
    count(*) FILTER (event_type = 'DetectedVulnerability' AND severity = 'Critical')
        AS critical_detections
FROM sync_incidents LEFT JOIN hosts USING (endpoint_id)
GROUP BY ALL
