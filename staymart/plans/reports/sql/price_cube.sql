SELECT CASE grouping(country, city) WHEN 0 THEN 'city' WHEN 1 THEN 'country' ELSE 'all' END AS geo_level,
    country, city, room_type, day_type, count(*) AS listing_count,
    sum(price)::DECIMAL(20, 2) AS total_price, min(price) AS min_price, max(price) AS max_price
FROM {{facts}}
GROUP BY ROLLUP (country, city), CUBE (room_type, day_type)
HAVING count(*) > 0
