SELECT
    group_id, group_name, team.id AS team_id, team.name AS team_name,
    (SELECT count(DISTINCT m.endpoint_id)
     FROM endpoint_groups m JOIN sync_endpoints e USING (endpoint_id)
     WHERE m.group_id = g.group_id) AS asset_count
FROM endpoint_groups g
QUALIFY row_number() OVER (PARTITION BY group_id ORDER BY seq) = 1
