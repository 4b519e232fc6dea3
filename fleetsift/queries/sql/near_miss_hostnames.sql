WITH agent AS (
    SELECT DISTINCT upper(split_part(endpoint_name, '.', 1)) AS a FROM sync_endpoints
), scanner AS (
    SELECT DISTINCT upper(split_part(hostname, '.', 1)) AS s
    FROM upsert_scanner_assets WHERE hostname <> 'Unknown Host'
)
SELECT a AS agent_key, s AS scanner_key,
    CASE length(s) - length(a) WHEN 1 THEN 'insert' WHEN -1 THEN 'delete' ELSE 'replace' END AS edit
FROM (FROM agent EXCEPT FROM scanner), (FROM scanner EXCEPT FROM agent)
WHERE least(length(a), length(s)) >= 6
    AND abs(length(a) - length(s)) <= 1
    AND list_bool_or([
        left(a, i - 1) = left(s, i - 1)
        AND substr(a, i + (length(a) >= length(s))::INT)
            = substr(s, i + (length(s) >= length(a))::INT)
        FOR i IN generate_series(1, greatest(length(a), length(s)))])
