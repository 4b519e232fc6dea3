-- The newest host list, with the first delivery of each endpoint.
SELECT *
FROM agent_endpoints
WHERE run_at = (SELECT max(run_at) FROM agent_endpoints)
QUALIFY row_number() OVER (PARTITION BY endpoint_id ORDER BY seq) = 1
