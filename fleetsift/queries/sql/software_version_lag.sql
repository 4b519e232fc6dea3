WITH written AS (
    SELECT endpoint_id, product_id, trim(replace(version_name, ',', '.'), ' ') AS label
    FROM installed_software
    WHERE endpoint_id IS NOT NULL AND product_id IS NOT NULL
), usable AS (
    SELECT endpoint_id, product_id,
        list_resize(TRY_CAST(string_split(label, '.') AS INT[]), 4, 0) AS numbers
    FROM written
    WHERE regexp_full_match(label, '[0-9]{1,9}(\.[0-9]{1,9}){0,3}')
), best AS (
    SELECT endpoint_id, product_id, max(numbers) AS numbers FROM usable GROUP BY ALL
)
SELECT
    b.endpoint_id, b.product_id,
    array_to_string(b.numbers, '.') AS installed_version,
    array_to_string(max(newer.numbers), '.') AS newest_version,
    count(*) AS versions_behind
FROM best b
JOIN (SELECT DISTINCT product_id, numbers FROM usable) newer
    ON newer.product_id = b.product_id AND newer.numbers > b.numbers
GROUP BY b.endpoint_id, b.product_id, b.numbers
