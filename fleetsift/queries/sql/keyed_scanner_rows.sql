SELECT
    cutoff, if(hostname <> '', upper(split_part(hostname, '.', 1)), 'UNKNOWN') AS hostname,
    regexp_replace(unnest(string_split(translate(cve, '[]"', ''), ',')),
        '^[[:space:]]+|[[:space:]]+$', '', 'g') AS cve_id,
    risk, status
FROM reconciliation_times
JOIN staged_scanner_history ON run_at = least(cutoff, (SELECT max(run_at) FROM scanner_assets))
