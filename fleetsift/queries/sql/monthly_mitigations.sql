SELECT endpoint_id, severity, mitigation_hours AS hours,
    date_trunc('month', CASE WHEN mitigated_ms <= 253402300799999
        THEN epoch_ms(mitigated_ms) END)::DATE AS month
FROM mitigation_hours
WHERE mitigation_hours >= 0
