-- The asset rows that have an id and were seen within 30 days of their poll.
SELECT * FROM timed_scanner_assets
WHERE asset_uuid IS NOT NULL AND seen_at >= run_at - INTERVAL 30 DAY
