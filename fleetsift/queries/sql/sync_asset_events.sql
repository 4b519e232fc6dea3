SELECT
    created_nano, endpoint_id, coalesce(endpoint_name, 'n/a') AS endpoint_name, event_type,
    if(event_type LIKE 'NewPublisher%', affected_publisher, coalesce(endpoint_external_id, 'Error'))
        AS publisher,
    if(event_type LIKE 'NewPublisher%', affected_product, coalesce(endpoint_os, 'Error'))
        AS product,
    created_ms, updated_ms, created_at, updated_at
FROM timed_events
WHERE event_type IN
    ('NewEndpoint', 'EndpointRemoved', 'NewPublisherProduct', 'NewPublisherOperatingSystem')
QUALIFY row_number() OVER (PARTITION BY created_nano ORDER BY seq) = 1
