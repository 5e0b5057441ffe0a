-- Every numeric value of the stacked listings under its column's name, with NaN as null.
SELECT column_name, nullif(value, 'NaN'::DOUBLE) AS value
FROM (
    SELECT COLUMNS(* EXCLUDE (row_id, source_path, room_type, room_shared, room_private, host_is_superhost))::DOUBLE
    FROM (SELECT 1) AS at_least_one_row (one)
    LEFT JOIN raw_listings ON true
)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (one))))
