SELECT severity, sum(copies) AS finding_count
FROM {finding_counts}
WHERE cve_id IS NULL OR cve_id = 'N/A'
GROUP BY severity
