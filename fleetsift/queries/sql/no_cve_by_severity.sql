SELECT severity, count(*) AS finding_count
FROM reconcile_feeds
WHERE cve_id IS NULL OR cve_id = 'N/A'
GROUP BY severity
