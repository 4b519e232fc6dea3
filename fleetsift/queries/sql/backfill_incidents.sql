WITH slices AS (
    SELECT slice_no - 1 AS slice_no, slice_start,
        least(slice_start + INTERVAL 30 DAY, TIMESTAMP '2024-01-31') AS slice_end
    FROM range(TIMESTAMP '2023-07-31', TIMESTAMP '2024-01-31', INTERVAL 30 DAY)
        WITH ORDINALITY s(slice_start, slice_no)
)
SELECT
    slice_no, slice_start, slice_end,
    count(*) FILTER (event_type = 'DetectedVulnerability') AS detections,
    count(*) FILTER (event_type = 'MitigatedVulnerability') AS mitigations,
    min(created_nano) AS first_nano, max(created_nano) AS last_nano
FROM slices
LEFT JOIN sync_incidents
    ON created_nano >= epoch_ns(slice_start) AND created_nano < epoch_ns(slice_end)
    AND created_nano > epoch_ns(TIMESTAMP '2023-07-31')
GROUP BY ALL
