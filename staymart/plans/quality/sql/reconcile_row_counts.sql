SELECT count(*) AS silver_row_count,
    count(*) FILTER (reason IS NULL) AS gold_row_count,
    count(*) FILTER (reason = 'unsound') AS unsound_rows,
    count(*) FILTER (reason = 'country') AS no_country_rows,
    count(*) FILTER (reason = 'city') AS no_city_rows,
    count(*) FILTER (reason = 'room_type') AS no_room_type_rows,
    count(*) FILTER (reason = 'day_type') AS no_day_type_rows
FROM (
    SELECT CASE
        WHEN NOT sound THEN 'unsound'
        WHEN country IS NULL THEN 'country'
        WHEN city IS NULL THEN 'city'
        WHEN room_type IS NULL THEN 'room_type'
        WHEN day_type IS NULL THEN 'day_type'
    END AS reason
    FROM {{judged_rows}}
)
