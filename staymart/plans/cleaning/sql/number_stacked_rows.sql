SELECT row_id, row_number() OVER (ORDER BY source_path, row_no NULLS LAST, row_id) - 1 AS stack_index
FROM raw_listings
