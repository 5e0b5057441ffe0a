SELECT country, countries.cost_of_living_index, countries.happiness_score, countries.gdp_per_capita,
    (round(100 * sum(price) / count(*)) / 100)::DECIMAL(10, 2) AS avg_listing_price, count(*) AS listing_count
FROM {{facts}}
JOIN {{staged_countries}} AS countries USING (country)
GROUP BY ALL
ORDER BY avg_listing_price DESC, country
