SELECT (row_number() OVER (ORDER BY count(*) DESC, city))::INTEGER AS city_rank, city, count(*) AS listing_count
FROM staged_listings
WHERE city IS NOT NULL
GROUP BY city
QUALIFY city_rank <= 5
ORDER BY city_rank
