SELECT
    endpoint_id, cve, last(severity ORDER BY created_nano) AS severity,
    first(created_at ORDER BY created_nano) AS open_since,
    last(created_at ORDER BY created_nano) AS last_detected_at, count(*) AS detections
FROM sync_incidents d
WHERE event_type = 'DetectedVulnerability' AND cve <> 'Error' AND NOT EXISTS (
    FROM sync_incidents m
    WHERE m.event_type = 'MitigatedVulnerability' AND m.endpoint_id = d.endpoint_id
        AND m.cve = d.cve AND m.created_nano > d.created_nano)
GROUP BY endpoint_id, cve
