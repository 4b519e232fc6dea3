SELECT
    endpoint_id, run_at, endpoint_name, endpoint_hash, alive,
    CASE connected_by_proxy WHEN true THEN 'True' WHEN false THEN 'False' ELSE '' END
        AS connected_by_proxy,
    CASE WHEN updated_ms BETWEEN -62135596800000 AND 253402300799999
        THEN epoch_ms(updated_ms) END AS last_contact_at
FROM agent_endpoints
QUALIFY row_number() OVER (PARTITION BY endpoint_id, run_at ORDER BY seq) = 1
