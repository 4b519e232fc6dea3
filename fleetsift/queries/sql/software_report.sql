SELECT
    endpoint_name,
    replace(application.name, ',', ' ') AS product_name,
    replace(raw_entry_name, ',', ' ') AS raw_entry_name,
    coalesce(replace(version_name, ',', '.'), '-') AS product_version,
    coalesce(replace(publisher_name, ',', ' '), replace(raw_entry_name, ',', '')) AS publisher_name,
    os_family, endpoint_id,
    coalesce('p' || product_id, 'a' || application.id) AS product_key
FROM installed_software
WHERE endpoint_id IS NOT NULL AND application.name IS NOT NULL AND raw_entry_name IS NOT NULL
