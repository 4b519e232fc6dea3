SELECT bigint(row_number() OVER (ORDER BY finding_count DESC, asset_uuid)) AS position, *
FROM (
    SELECT
        asset_uuid, hostname, ip_address, operating_system,
        coalesce(n, 0) AS finding_count, avg_cvss
    FROM {stored_scanner_assets}
    LEFT JOIN (
        SELECT asset_uuid, count(*) AS n, avg(cvss) AS avg_cvss
        FROM {stored_scanner_findings}
        GROUP BY asset_uuid
    ) USING (asset_uuid)
    ORDER BY finding_count DESC, asset_uuid
    LIMIT 10
)
ORDER BY position
