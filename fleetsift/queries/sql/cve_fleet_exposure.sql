WITH sides AS (
    SELECT hostname, cve_id, arg_max(status, nano) = 'DetectedVulnerability' AS for_agent,
        false AS for_scanner
    FROM keyed_agent_rows WHERE isinf(cutoff) GROUP BY ALL
    UNION ALL
    SELECT hostname, cve_id, false,
        coalesce(lower(status) NOT IN ('mitigated', 'fixed', 'patched', 'resolved'), true)
    FROM keyed_scanner_rows WHERE isinf(cutoff)
)
SELECT cve_id, count(DISTINCT hostname) AS hosts,
    count(DISTINCT hostname) FILTER (for_agent) AS agent_open,
    count(DISTINCT hostname) FILTER (for_scanner) AS scanner_open,
    count(DISTINCT hostname) FILTER (for_agent OR for_scanner) AS open_hosts,
    count(DISTINCT coalesce(
        [k FOR k IN ['KORVAL', 'MEZTIN', 'OLDRUN', 'VESPIK'] IF contains(hostname, k)][1], 'OTROS')
    ) FILTER (for_agent OR for_scanner) AS open_groups,
    any_value(epss) AS epss
FROM sides LEFT JOIN latest_scores ON cve = cve_id
WHERE cve_id NOT IN ('', 'N/A')
GROUP BY cve_id
