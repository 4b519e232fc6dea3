SELECT *,
    bigint(decode(severity, 'Critical', 1, 'High', 2, 'Medium', 3, 'Low', 4, 5)) AS sort_order
FROM (
    SELECT
        decode(severity, '0', 'Info', '1', 'Low', '2', 'Medium', '3', 'High', '4', 'Critical',
            severity) AS severity,
        count(*) AS finding_count,
        double(round(avg(try_cast(cvss AS decimal(28, 18))), 2)) AS avg_cvss
    FROM {stored_scanner_findings}
    GROUP BY 1
)
ORDER BY sort_order, severity
