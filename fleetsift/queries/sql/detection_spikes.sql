WITH per_cve AS (
    SELECT publisher, created_at::DATE AS report_date, cve, count(*) AS found
    FROM sync_incidents
    WHERE event_type = 'DetectedVulnerability'
    GROUP BY ALL
), daily AS (
    SELECT publisher, report_date, sum(found)::BIGINT AS detections,
        first(cve ORDER BY found DESC, cve) AS top_cve
    FROM per_cve
    GROUP BY ALL
), compared AS (
    SELECT *,
        (SELECT coalesce(sum(detections), 0) FROM daily e
         WHERE e.publisher = d.publisher AND d.report_date - e.report_date BETWEEN 1 AND 28)
            AS earlier
    FROM daily d
)
SELECT publisher, report_date, detections, earlier / 28 AS baseline, top_cve
FROM compared
WHERE detections >= 5 AND detections * 28 > 3 * earlier
    AND report_date - (SELECT min(report_date) FROM daily) >= 28
