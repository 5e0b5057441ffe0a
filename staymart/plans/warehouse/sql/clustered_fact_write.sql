WITH facts AS {{facts}},
lookups AS (
    SELECT 'all' AS lookup_name, count(*) AS listing_count, sum(price) AS total FROM facts
    UNION ALL SELECT 'city', count(*), sum(price) FROM facts WHERE city = 'Orrowmere'
    UNION ALL SELECT 'room_type', count(*), sum(price) FROM facts WHERE room_type = 'Shared room'
    UNION ALL SELECT 'day_type', count(*), sum(price) FROM facts WHERE day_type = 'weekend'
    UNION ALL SELECT 'host', count(*), sum(price) FROM facts WHERE host_is_superhost
)
SELECT lookup_name, listing_count, coalesce(total, 0)::DECIMAL(20, 2) AS total_price FROM lookups
