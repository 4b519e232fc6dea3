SELECT
    feed, count(event_key) AS row_count, min(event_key) AS lowest_key,
    coalesce(max(event_key) FILTER (event_key <= epoch_ns(TIMESTAMP '2024-01-31')),
        epoch_ns(TIMESTAMP '2022-01-01')) AS resume_after
FROM (VALUES ('incidents'), ('asset_events'), ('impersonation'), ('tasks')) f(feed)
LEFT JOIN stream_event_ingest ON feed = log_name
GROUP BY feed
UNION ALL
SELECT 'endpoints', count(*), min(endpoint_id), coalesce(max(endpoint_id), 0) FROM sync_endpoints
