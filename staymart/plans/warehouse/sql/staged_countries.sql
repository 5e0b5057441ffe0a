-- Each country with the indicators of its earliest sound row.
SELECT country, cost_of_living_index, rent_index, groceries_index, restaurant_price_index,
    happiness_score, gdp_per_capita, batch_no AS first_batch,
    count(DISTINCT indicator_set) OVER (PARTITION BY country) AS indicator_sets
FROM {{sound_rows}}
WHERE country IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY country ORDER BY batch_no, stage_id) = 1
