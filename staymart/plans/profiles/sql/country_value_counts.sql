SELECT country, count(*) AS listing_count
FROM staged_listings
WHERE country IS NOT NULL
GROUP BY country
ORDER BY listing_count DESC, country
