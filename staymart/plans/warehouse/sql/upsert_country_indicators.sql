WITH newest AS (
    SELECT country,
        arg_max(COLUMNS('(living|rent|groceries|price)_index|happiness_score|gdp_per_capita'), (batch_no, stage_id))
    FROM {{sound_rows}}
    WHERE country IS NOT NULL
    GROUP BY country
),
refreshed AS (
    SELECT country_key, country,
        coalesce(newest.cost_of_living_index, stored.cost_of_living_index) AS cost_of_living_index,
        coalesce(newest.rent_index, stored.rent_index) AS rent_index,
        coalesce(newest.groceries_index, stored.groceries_index) AS groceries_index,
        coalesce(newest.restaurant_price_index, stored.restaurant_price_index) AS restaurant_price_index,
        coalesce(newest.happiness_score, stored.happiness_score) AS happiness_score,
        coalesce(newest.gdp_per_capita, stored.gdp_per_capita) AS gdp_per_capita
    FROM stored_countries AS stored
    LEFT JOIN newest USING (country)
)
SELECT *, 'unchanged' AS merge_action FROM (FROM refreshed INTERSECT FROM stored_countries)
UNION ALL
SELECT *, 'updated' FROM (FROM refreshed EXCEPT FROM stored_countries)
UNION ALL
SELECT (SELECT coalesce(max(country_key), 0) FROM stored_countries) + row_number() OVER (ORDER BY country),
    *, 'inserted'
FROM newest
ANTI JOIN stored_countries USING (country)
