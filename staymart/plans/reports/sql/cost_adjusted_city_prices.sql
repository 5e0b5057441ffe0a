SELECT *, if(adjusted_price IS NULL, NULL, rank() OVER (ORDER BY adjusted_price NULLS LAST))::INTEGER AS price_rank
FROM (
    SELECT city, country, count(*) AS listing_count,
        if(cost > 0, round((1000000 * sum(price)) / (100 * cost * count(*))) / 100, NULL)::DECIMAL(16, 2)
            AS adjusted_price
    FROM {{facts}}
    JOIN (SELECT country, cost_of_living_index AS cost FROM {{staged_countries}}) USING (country)
    GROUP BY city, country, cost
)
