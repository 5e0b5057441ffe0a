-- Without the city key, which for new cities depends on the order of arrival.
SELECT city, country, is_new, count(price) AS listing_count, coalesce(sum(price), 0)::DECIMAL(20, 2) AS total_price
FROM {{load_dim_city}}
LEFT JOIN {{facts}} USING (city, country)
GROUP BY city_key, city, country, is_new
