WITH named AS (
    SELECT
        CASE severity WHEN '0' THEN 'Info' WHEN '1' THEN 'Low' WHEN '2' THEN 'Medium'
            WHEN '3' THEN 'High' WHEN '4' THEN 'Critical' ELSE severity END AS severity,
        (TRY_CAST(cvss::VARCHAR AS DECIMAL(28, 9)) * 1000000000)::HUGEINT AS billionths
    FROM upsert_scanner_findings
)
SELECT
    severity, count(*) AS finding_count,
    ((sum(billionths) // count(billionths) + 5000000) // 10000000) / 100 AS avg_cvss,
    coalesce(list_position(['Critical', 'High', 'Medium', 'Low'], severity), 5)::BIGINT
        AS sort_order
FROM named
GROUP BY severity
