SELECT
    endpoint_id, endpoint_name, endpoint_hash, alive, os_name, agent_version,
    coalesce(substatus, '') AS substatus,
    CASE connected_by_proxy WHEN true THEN 'True' WHEN false THEN 'False' ELSE '' END
        AS connected_by_proxy,
    CASE WHEN token_ms BETWEEN -62135596800000 AND 253402300799999
        THEN epoch_ms(token_ms) END AS token_issued_at,
    created_ms AS deployed_ms,
    updated_ms AS last_contact_ms,
    CASE WHEN created_ms BETWEEN -62135596800000 AND 253402300799999
        THEN epoch_ms(created_ms) END AS deployed_at,
    CASE WHEN updated_ms BETWEEN -62135596800000 AND 253402300799999
        THEN epoch_ms(updated_ms) END AS last_contact_at
FROM listed_endpoints
