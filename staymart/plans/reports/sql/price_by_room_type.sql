SELECT room_type, (round(100 * sum(price) / count(*)) / 100)::DECIMAL(10, 2) AS avg_price,
    count(*) AS listing_count
FROM {{facts}}
GROUP BY room_type
ORDER BY avg_price DESC, room_type
