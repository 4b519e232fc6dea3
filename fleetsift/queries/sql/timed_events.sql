-- The agent's events with their times and the software that they concern.
SELECT
    *,
    CASE WHEN created_ms BETWEEN -62135596800000 AND 253402300799999
        THEN epoch_ms(created_ms) END AS created_at,
    CASE WHEN updated_ms BETWEEN -62135596800000 AND 253402300799999
        THEN epoch_ms(updated_ms) END AS updated_at,
    coalesce(affected.publisher_name, affected.publisher_id::VARCHAR, 'Error')
        AS affected_publisher,
    coalesce(affected.name, '') AS affected_product
FROM (SELECT *, if(os IS NULL, product, os) AS affected FROM incident_events)
