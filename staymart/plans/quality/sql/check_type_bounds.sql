WITH measured AS (
    SELECT * EXCLUDE (batch_no, scraped_at, room_shared, room_private, host_is_superhost, multi, biz, bedrooms)
        REPLACE (
            length(country)::DOUBLE AS country, length(city)::DOUBLE AS city,
            length(room_type)::DOUBLE AS room_type, length(day_type)::DOUBLE AS day_type
        )
    FROM staged_listings
),
cells AS (
    SELECT *, found_value::VARCHAR AS digits
    FROM (UNPIVOT measured ON COLUMNS(* EXCLUDE (stage_id)) INTO NAME column_name VALUE found_value)
)
SELECT DISTINCT stage_id, column_name, found_value
FROM cells
WHERE CASE
    WHEN column_name IN ('country', 'city') THEN found_value > 100
    WHEN column_name = 'room_type' THEN found_value > 50
    WHEN column_name = 'day_type' THEN found_value > 10
    WHEN column_name = 'real_sum' THEN try_cast(digits AS DECIMAL(10, 2)) IS NULL
    WHEN column_name = 'person_capacity' THEN try_cast(digits AS DECIMAL(4, 1)) IS NULL
    WHEN column_name = 'cleanliness_rating' THEN try_cast(digits AS DECIMAL(4, 2)) IS NULL
    WHEN column_name = 'guest_satisfaction_overall' THEN try_cast(digits AS DECIMAL(5, 2)) IS NULL
    WHEN column_name IN ('dist', 'metro_dist') THEN try_cast(digits AS DECIMAL(8, 4)) IS NULL
    WHEN column_name IN ('lat', 'lng') THEN try_cast(digits AS DECIMAL(9, 6)) IS NULL
    WHEN column_name SIMILAR TO '(attr|rest)_index.*' THEN try_cast(digits AS DECIMAL(10, 4)) IS NULL
    WHEN column_name = 'happiness_score' THEN try_cast(digits AS DECIMAL(5, 3)) IS NULL
    WHEN column_name = 'gdp_per_capita' THEN try_cast(digits AS DECIMAL(6, 3)) IS NULL
    ELSE try_cast(digits AS DECIMAL(6, 2)) IS NULL
END
