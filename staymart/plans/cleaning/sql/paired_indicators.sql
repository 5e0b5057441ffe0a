SELECT country, cost_of_living_index, rent_index, groceries_index, restaurant_price_index,
    happiness_score, gdp_per_capita
FROM cost_of_living
JOIN happiness USING (country)
