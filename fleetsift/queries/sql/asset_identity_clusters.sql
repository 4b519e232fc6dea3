WITH RECURSIVE hosts AS (
    SELECT 'agent:' || endpoint_id AS node_id, [endpoint_name] AS names, []::VARCHAR[] AS addresses
    FROM sync_endpoints
    UNION ALL
    SELECT 'scanner:' || asset_uuid, list_concat(hostname, fqdn), ipv4
    FROM scanner_assets
    WHERE asset_uuid IS NOT NULL AND run_at = (SELECT max(run_at) FROM scanner_assets)
), marks AS (
    SELECT node_id, 'name' AS kind, split_part(lower(trim(name, ' ')), '.', 1) AS mark
    FROM hosts, unnest(names) n(name)
    WHERE mark NOT IN ('', 'localhost') AND NOT regexp_full_match(mark, '[0-9]+')
    UNION ALL
    SELECT node_id, 'address', address
    FROM hosts, unnest(addresses) a(address)
    WHERE address <> '' AND address NOT LIKE '127.%'
), links AS (
    SELECT DISTINCT a.node_id AS here, b.node_id AS there
    FROM marks a JOIN marks b USING (kind, mark)
), reached AS (
    SELECT node_id, node_id AS other FROM hosts
    UNION
    SELECT node_id, there FROM reached JOIN links ON other = here
)
SELECT
    node_id, min(other) AS cluster_id,
    count(*) FILTER (other LIKE 'agent:%') AS agent_nodes,
    count(*) FILTER (other LIKE 'scanner:%') AS scanner_nodes
FROM reached
GROUP BY node_id
