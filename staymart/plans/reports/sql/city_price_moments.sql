SELECT city, country, count(*) AS listing_count, sum(price) AS sum_price,
    sum(price::DECIMAL(20, 2) * price) AS sum_price_sq, sum(dist) AS sum_dist,
    sum(dist * dist) AS sum_dist_sq, sum(dist * price) AS sum_dist_price
FROM {{facts}}
GROUP BY city, country
