SELECT country, city, room_type, room_shared, room_private,
    host_is_superhost, is_multi_listing, is_business_listing, day_type,
    count(*) AS listing_count, sum(price)::DECIMAL(20, 2) AS total_price
FROM {{facts}}
GROUP BY ALL
