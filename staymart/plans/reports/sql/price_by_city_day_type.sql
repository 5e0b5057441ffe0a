-- Dividing whole cents keeps halfway cases exact.
SELECT city, day_type, (round(100 * sum(price) / count(*)) / 100)::DECIMAL(10, 2) AS avg_price,
    count(*) AS listing_count
FROM {{facts}}
GROUP BY city, day_type
ORDER BY avg_price DESC, city, day_type
