WITH compared AS (
    SELECT contains(source_path, 'weekday') AS on_weekday, room_type,
        nullif(COLUMNS(* EXCLUDE (row_id, source_path, room_type))::DOUBLE, 'NaN'::DOUBLE)
    FROM raw_listings
)
SELECT count(*) AS row_count,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM compared)) AS duplicates_with_index,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (row_no) FROM compared)) AS duplicates_without_index
FROM compared
