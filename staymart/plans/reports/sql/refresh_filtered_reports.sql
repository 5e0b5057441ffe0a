WITH all_facts AS (
    SELECT city, room_type, host_is_superhost, day_type, price, false AS is_new
    FROM stored_facts
    JOIN stored_cities USING (city_key)
    JOIN stored_room_types USING (room_type_key)
    JOIN stored_hosts USING (host_key)
    JOIN (VALUES (1, 'weekend'), (3, 'weekday'), (6, 'midweek')) AS days (day_type_key, day_type) USING (day_type_key)
    UNION ALL
    SELECT city, room_type, host_is_superhost, day_type, price, true FROM {{waiting_facts}}
),
slices AS (
    SELECT 'city' AS slice_name, * FROM all_facts WHERE city = 'Orrowmere'
    UNION ALL SELECT 'room_type', * FROM all_facts WHERE room_type = 'Shared room'
    UNION ALL SELECT 'day_type', * FROM all_facts WHERE day_type = 'weekend'
    UNION ALL SELECT 'host', * FROM all_facts WHERE host_is_superhost
)
SELECT slice_name, city, day_type, count(*) AS listing_count, count(*) FILTER (is_new) AS new_count,
    (round(100 * sum(price) / count(*)) / 100)::DECIMAL(10, 2) AS avg_price
FROM slices
GROUP BY slice_name, city, day_type
