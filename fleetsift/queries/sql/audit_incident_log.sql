WITH listed AS (
    SELECT DISTINCT run_at, endpoint_hash, cve, true AS is_listed FROM normalize_active_vulns
), logged AS (
    SELECT a.run_at, a.endpoint_hash, cve, max(created_nano) AS last_event_nano,
        arg_max(event_type, created_nano) = 'DetectedVulnerability' AS is_open
    FROM (SELECT DISTINCT run_at, endpoint_hash FROM vulnerability_answer_pages) a
    JOIN sync_incidents e ON a.endpoint_hash = e.endpoint_hash AND created_nano <= epoch_ns(run_at)
    WHERE cve <> 'Error'
    GROUP BY ALL
)
SELECT run_at, endpoint_hash, cve,
    CASE WHEN is_open IS NULL THEN 'never_logged' WHEN is_open THEN 'not_listed'
        ELSE 'still_listed' END AS mismatch,
    last_event_nano
FROM listed FULL JOIN logged USING (run_at, endpoint_hash, cve)
WHERE coalesce(is_listed, false) <> coalesce(is_open, false)
