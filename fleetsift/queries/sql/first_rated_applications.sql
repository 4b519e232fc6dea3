SELECT * FROM applications
QUALIFY row_number() OVER (PARTITION BY product_hash ORDER BY seq) = 1
