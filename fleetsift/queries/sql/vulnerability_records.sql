-- The complete records of all answers, each with its place in its answer.
SELECT
    page_offset, place, run_at, endpoint_hash, endpoint_id, endpoint_name,
    r.vulnerability.cve, r.vulnerability.id AS vulnerability_id, r.vulnerability.severity,
    r.vulnerability.base_score, r.vulnerability.exploitability,
    replace(translate(r.vulnerability.summary, ',;''"' || chr(13), ''), chr(10), '>>') AS summary,
    translate(coalesce(r.os_name, r.product_name, ''), ',;', '') AS product_name,
    CASE WHEN r.os_name IS NOT NULL THEN 'SO' WHEN r.product_name IS NOT NULL THEN 'App' ELSE '' END
        AS cve_type,
    translate(r.raw_entry_name, ',;', '') AS raw_entry_name,
    coalesce(r.version_name, '') AS version_name,
    coalesce(r.sub_version, r.raw_entry_name) AS sub_version,
    if(r.patch.id > 0, r.patch.id, 0) AS patch_id,
    if(r.patch.id > 0, r.patch.name, 'n\a') AS patch_name,
    if(r.patch.id > 0 AND r.patch.release_date >= 1, r.patch.release_date, r.created_ms)
        AS patch_release_date,
    CASE WHEN patch_release_date BETWEEN 10000000001 AND 253402300799999
            THEN epoch_ms(patch_release_date)
        WHEN patch_release_date BETWEEN -62135596800 AND 10000000000
            THEN epoch_ms(patch_release_date * 1000)
        ELSE TIMESTAMP '2024-01-31' END AS patch_released_at,
    CASE WHEN r.created_ms BETWEEN -62135596800000 AND 253402300799999
        THEN epoch_ms(r.created_ms) END AS created_at,
    CASE WHEN r.updated_ms BETWEEN -62135596800000 AND 253402300799999
        THEN epoch_ms(r.updated_ms) END AS updated_at,
    'https://vulns.example/' || r.vulnerability.id || '/' || r.vulnerability.cve AS link
FROM (
    SELECT * EXCLUDE (records), unnest(records) AS r, generate_subscripts(records, 1) AS place
    FROM vulnerability_answer_pages
)
WHERE r.vulnerability.id IS NOT NULL AND r.vulnerability.cve IS NOT NULL
