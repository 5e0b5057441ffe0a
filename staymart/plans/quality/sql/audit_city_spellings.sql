SELECT lower(rtrim(city, ' ')) AS folded_city, lower(rtrim(country, ' ')) AS folded_country,
    count(*) AS spelling_count, sum(n)::BIGINT AS listing_count,
    first(city ORDER BY n DESC, city, country) AS main_city,
    first(country ORDER BY n DESC, city, country) AS main_country,
    (sum(n) - max(n))::BIGINT AS stray_count
FROM (SELECT city, country, count(*) AS n FROM staged_listings GROUP BY ALL)
WHERE city IS NOT NULL AND country IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
