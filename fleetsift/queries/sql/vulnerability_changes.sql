WITH cve_sets AS (
    SELECT endpoint_hash, run_at, list(DISTINCT cve) AS cves
    FROM normalize_active_vulns GROUP BY ALL
), compared AS (
    SELECT endpoint_hash, run_at, coalesce(cves, []) AS later,
        lag(coalesce(cves, [])) OVER polls AS earlier,
        lag(run_at) OVER polls AS previous_run_at,
        total_count = lag(total_count) OVER polls AS same_total
    FROM vulnerability_answer_pages LEFT JOIN cve_sets USING (endpoint_hash, run_at)
    WHERE page_offset = 0
    WINDOW polls AS (PARTITION BY endpoint_hash ORDER BY run_at)
)
SELECT endpoint_hash, run_at, cve, if(cve IN later, 'new', 'gone') AS change, previous_run_at,
    same_total
FROM (SELECT *, unnest(list_concat(earlier, later)) AS cve FROM compared)
WHERE previous_run_at IS NOT NULL AND (cve IN later) <> (cve IN earlier)
