SELECT * EXCEPT (seq, run_at),
    CASE
        WHEN base_score <= 3.9D THEN 'Low'
        WHEN base_score <= 6.9D THEN 'Medium'
        WHEN base_score <= 8.9D THEN 'High'
        ELSE 'Critical'
    END AS severity_band
FROM {incidents}
