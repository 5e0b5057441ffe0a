WITH counts AS (
    SELECT count(source_path) AS source_path, count(room_type) AS room_type,
        count(nullif(COLUMNS(* EXCLUDE (source_path, room_type))::DOUBLE, 'NaN'::DOUBLE))
    FROM raw_listings
),
described AS (
    SELECT column_name, (row_number() OVER ())::INTEGER AS ordinal,
        CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(column_type) END AS data_type
    FROM (DESCRIBE raw_listings)
)
SELECT column_name, ordinal, data_type, (SELECT count(*) FROM raw_listings) AS row_count, non_null_count
FROM described
JOIN (UNPIVOT counts ON COLUMNS(*) INTO NAME column_name VALUE non_null_count) USING (column_name)
