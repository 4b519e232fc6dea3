SELECT
    cutoff, if(hostname <> '', upper(split_part(hostname, '.', 1)), 'UNKNOWN') AS hostname,
    cve AS cve_id, severity, status, incident_id::BIGINT AS nano
FROM staged_agent_history
