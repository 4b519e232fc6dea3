SELECT * EXCLUDE (page_offset, place) FROM vulnerability_records
