SELECT
    cutoff, hostname, cve_id, coalesce(risk, severity) AS severity,
    CASE WHEN a.hostname IS NULL THEN 'SCANNER_ONLY' WHEN s.hostname IS NULL THEN 'AGENT_ONLY'
        ELSE 'AMBAS' END AS source_detection,
    coalesce(s.status, a.status) AS status,
    CASE WHEN hostname LIKE '%KORVAL%' THEN 'KORVAL' WHEN hostname LIKE '%MEZTIN%' THEN 'MEZTIN'
        WHEN hostname LIKE '%OLDRUN%' THEN 'OLDRUN' WHEN hostname LIKE '%VESPIK%' THEN 'VESPIK'
        ELSE 'OTROS' END AS group_name
FROM keyed_scanner_rows s FULL JOIN keyed_agent_rows a USING (cutoff, hostname, cve_id)
