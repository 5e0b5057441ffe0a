SELECT city, country, floor(dist)::INTEGER AS band_km, count(*) AS listing_count,
    avg(price) AS avg_price, median(price::DOUBLE) AS median_price
FROM {{facts}}
GROUP BY ALL
