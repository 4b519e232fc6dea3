WITH marked AS (
    SELECT *, event_type = 'DetectedVulnerability' AS found,
        found AND NOT lag(found, 1, false) OVER timeline AS opens
    FROM sync_incidents
    WHERE cve <> 'Error'
    WINDOW timeline AS (PARTITION BY endpoint_id, cve ORDER BY created_nano)
), numbered AS (
    SELECT *,
        count(*) FILTER (opens) OVER (PARTITION BY endpoint_id, cve ORDER BY created_nano)
            AS episode_no
    FROM marked
)
SELECT
    endpoint_id, cve, episode_no,
    first(severity ORDER BY created_nano) AS severity,
    first(created_at ORDER BY created_nano) AS opened_at,
    first(created_at ORDER BY created_nano) FILTER (NOT found) AS closed_at,
    count(*) FILTER (found) AS detections,
    (epoch_ms(closed_at) - epoch_ms(opened_at)) / 3600000 AS exposure_hours
FROM numbered
WHERE episode_no > 0
GROUP BY endpoint_id, cve, episode_no
