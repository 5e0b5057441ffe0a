WITH countries AS (SELECT country_key, country FROM {{load_dim_country}}),
unseen AS (
    SELECT city, country_key, min(batch_no) AS first_batch
    FROM {{sound_rows}}
    JOIN countries USING (country)
    ANTI JOIN stored_cities USING (city, country_key)
    WHERE city IS NOT NULL
    GROUP BY ALL
),
cities AS (
    SELECT *, false AS is_new FROM stored_cities
    UNION ALL
    SELECT (SELECT coalesce(max(city_key), 0) FROM stored_cities)
        + row_number() OVER (ORDER BY first_batch, city, country_key), city, country_key, true
    FROM unseen
)
SELECT city_key, city, country_key, country, is_new FROM cities LEFT JOIN countries USING (country_key)
