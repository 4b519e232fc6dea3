WITH accepted AS (
    SELECT
        f.* REPLACE (coalesce(cve, 'N/A') AS cve),
        CASE WHEN regexp_full_match(first_found,
                '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{3})?(Z|[+-]\d\d:\d\d)')
            THEN make_timestamp(epoch_us(TRY_CAST(first_found AS TIMESTAMPTZ))) END AS first_at,
        CASE WHEN regexp_full_match(last_found,
                '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{3})?(Z|[+-]\d\d:\d\d)')
            THEN make_timestamp(epoch_us(TRY_CAST(last_found AS TIMESTAMPTZ))) END AS last_at
    FROM scanner_findings f
    JOIN upsert_scanner_assets a ON a.asset_uuid = f.asset_uuid AND a.created_at <= f.run_at
    WHERE plugin_id IS NOT NULL
)
SELECT
    asset_uuid, plugin_id::VARCHAR AS plugin_id, cve,
    if(v3_base_score <> 0, v3_base_score, v2_base_score) AS cvss,
    severity_default_id::VARCHAR AS severity, plugin_name AS vulnerability_name,
    first_value(first_at) OVER (finding ORDER BY run_at, seq) AS first_found,
    last_at AS last_found, vulnerability_state AS state,
    min(run_at) OVER finding AS created_at, run_at AS updated_at
FROM accepted
WINDOW finding AS (PARTITION BY asset_uuid, plugin_id, cve)
QUALIFY row_number() OVER (finding ORDER BY run_at DESC, seq DESC) = 1
