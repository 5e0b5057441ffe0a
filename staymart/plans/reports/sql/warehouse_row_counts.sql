SELECT count(DISTINCT country) AS country_count,
    count(DISTINCT (city, country)) FILTER (city IS NOT NULL AND country IS NOT NULL) AS city_count,
    count(DISTINCT (room_type, room_shared, room_private)) FILTER (room_type IS NOT NULL) AS room_type_count,
    count(DISTINCT (host_is_superhost, is_multi_listing, is_business_listing)) AS host_profile_count,
    count(DISTINCT day_type) AS day_type_count,
    count(*) FILTER (loadable) AS fact_row_count
FROM {{sound_rows}}
