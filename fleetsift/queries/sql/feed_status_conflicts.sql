WITH agent AS (
    SELECT hostname, cve_id, arg_max(status, nano) = 'MitigatedVulnerability' AS fixed,
        max(nano) AS last_agent_nano, count(*) AS agent_rows
    FROM keyed_agent_rows WHERE isinf(cutoff) GROUP BY ALL
), scanner AS (
    SELECT hostname, cve_id, count(*) AS scanner_rows,
        count(*) FILTER (lower(status) IN ('mitigated', 'fixed', 'patched', 'resolved')) = count(*)
            AS fixed
    FROM keyed_scanner_rows WHERE isinf(cutoff) GROUP BY ALL
)
SELECT hostname, cve_id, if(agent.fixed, 'Agent', 'Scanner') AS fixed_by, last_agent_nano,
    agent_rows, scanner_rows
FROM agent JOIN scanner USING (hostname, cve_id)
WHERE hostname <> 'UNKNOWN' AND agent.fixed <> scanner.fixed
