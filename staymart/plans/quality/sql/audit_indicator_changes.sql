WITH usual AS (
    SELECT country, indicator_name, batch_no, value
    FROM (SELECT * FROM {{judged_rows}} WHERE sound AND country IS NOT NULL)
    UNPIVOT (value FOR indicator_name IN (
        cost_of_living_index, rent_index, groceries_index, restaurant_price_index, happiness_score, gdp_per_capita
    ))
    GROUP BY country, indicator_name, batch_no, value
    QUALIFY row_number() OVER (PARTITION BY country, indicator_name, batch_no ORDER BY count(*) DESC, value) = 1
)
SELECT country, indicator_name, batch_no,
    lag(value) OVER (PARTITION BY country, indicator_name ORDER BY batch_no) AS old_value, value AS new_value
FROM usual
QUALIFY old_value != new_value
