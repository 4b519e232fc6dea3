WITH durations AS (
    SELECT severity, closed_at,
        greatest(0, (epoch_ms(coalesce(closed_at, TIMESTAMP '2024-01-31')) - epoch_ms(opened_at))
            // 86400000) AS days
    FROM exposure_episodes
), steps AS (
    SELECT severity, days,
        (SELECT count(*) FROM durations r WHERE r.severity = d.severity AND r.days >= d.days)
            AS at_risk,
        count(*) AS closed
    FROM durations d
    WHERE closed_at IS NOT NULL
    GROUP BY severity, days
)
SELECT *,
    product(1 - closed / at_risk) OVER (PARTITION BY severity ORDER BY days) AS still_open_share
FROM steps
