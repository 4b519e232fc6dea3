SELECT
    cutoff::DATE AS snapshot_date, group_name, count(*) AS total_detected,
    count(*) FILTER (lower(status) IN ('mitigated', 'fixed', 'patched', 'resolved'))
        AS total_resolved,
    (((20000 * total_resolved + total_detected) // (2 * total_detected)) * 0.01)::DECIMAL(5, 2)
        AS mitigation_percentage
FROM reconciled_history
WHERE isfinite(cutoff)
GROUP BY cutoff, group_name
