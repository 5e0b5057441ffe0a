SELECT rule_name, key_value, count(*) AS copies
FROM (
    SELECT 'stage_id' AS rule_name, stage_id::VARCHAR AS key_value FROM staged_listings
    UNION ALL SELECT 'cost_country', country FROM cost_of_living
    UNION ALL SELECT 'happiness_country', country FROM happiness
    UNION ALL
    SELECT 'dim_country', country
    FROM staged_listings
    GROUP BY country, cost_of_living_index, rent_index, groceries_index, restaurant_price_index,
        happiness_score, gdp_per_capita
)
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
