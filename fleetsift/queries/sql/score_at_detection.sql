SELECT
    created_nano, endpoint_id, cve,
    max(score_date) FILTER (score_date <= created_at::DATE) AS score_date,
    arg_max(epss, score_date) FILTER (score_date <= created_at::DATE) AS epss_then,
    arg_max(epss, score_date) AS epss_latest
FROM sync_incidents LEFT JOIN load_exploit_scores USING (cve)
WHERE event_type = 'DetectedVulnerability'
GROUP BY created_nano, endpoint_id, cve
