SELECT
    product_hash, product_name, risk_level, risk_score,
    row_number() OVER ranking AS position,
    (row_number() OVER ranking - 1) // 500 + 1 AS page_no
FROM sync_applications
WINDOW ranking AS (PARTITION BY risk_level ORDER BY risk_score DESC NULLS LAST, product_hash)
