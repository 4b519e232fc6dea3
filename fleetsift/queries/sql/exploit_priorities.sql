SELECT
    endpoint_hash,
    row_number() OVER (
        PARTITION BY endpoint_hash ORDER BY epss DESC NULLS LAST, base_score DESC NULLS LAST, cve)
        AS priority,
    cve, epss, score_date, severity, base_score, product_name, patch_id
FROM clean_vulnerability_report LEFT JOIN latest_scores USING (cve)
QUALIFY priority <= 5
