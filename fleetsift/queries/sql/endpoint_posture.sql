SELECT
    endpoint_id, endpoint_name,
    (SELECT count(*) FROM sync_group_members WHERE endpoint_id = e.endpoint_id) AS group_count,
    (SELECT count(DISTINCT product_id) FROM installed_software WHERE endpoint_id = e.endpoint_id)
        AS products,
    (SELECT count(*) FROM clean_vulnerability_report WHERE endpoint_hash = e.endpoint_hash)
        AS open_cves,
    (SELECT count(*) FROM clean_vulnerability_report
     WHERE endpoint_hash = e.endpoint_hash AND severity = 'Critical') AS critical_cves,
    (SELECT count(DISTINCT patch_name) FROM normalize_patch_buckets
     WHERE endpoint_hash = e.endpoint_hash AND run_at = (SELECT max(run_at) FROM patch_pages))
        AS pending_patches,
    (SELECT count(*) FROM task_states
     WHERE endpoint_id = e.endpoint_id AND action_status = 'Failed') AS failed_tasks,
    (SELECT count(*) FROM sync_impersonation_events WHERE endpoint_id = e.endpoint_id)
        AS impersonation_attempts,
    lower(trim(coalesce(endpoint_name, endpoint_hash, 'unknown'), ' '))
        IN (SELECT unified_asset_id FROM unified_assets WHERE source = 'Scanner') AS scanned
FROM sync_endpoints e
