SELECT * EXCLUDE (page_offset, place, run_at)
FROM newest_vulnerabilities
QUALIFY row_number() OVER (PARTITION BY endpoint_hash, cve ORDER BY page_offset, place) = 1
