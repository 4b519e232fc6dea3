SELECT
    *,
    CASE WHEN regexp_full_match(last_seen,
            '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{3})?(Z|[+-]\d\d:\d\d)')
        THEN make_timestamp(epoch_us(TRY_CAST(last_seen AS TIMESTAMPTZ))) END AS seen_at
FROM scanner_assets
