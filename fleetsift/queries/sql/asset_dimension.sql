SELECT DISTINCT hostname AS hostname_normalized, group_name AS group_assignment,
    TIMESTAMP '2024-01-31' AS last_updated
FROM reconcile_feeds
