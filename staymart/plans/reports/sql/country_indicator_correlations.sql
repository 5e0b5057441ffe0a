WITH countries AS (
    SELECT COLUMNS(* EXCLUDE (country, first_batch, indicator_sets))::DOUBLE
    FROM {{staged_countries}}
    JOIN (SELECT country, avg(price) AS price FROM {{facts}} GROUP BY country) USING (country)
    UNION ALL BY NAME
    SELECT NULL AS price
)
SELECT indicator_name, count(value) AS country_count, nullif(corr(value, price), 'NaN'::DOUBLE) AS price_correlation
FROM countries
UNPIVOT INCLUDE NULLS (value FOR indicator_name IN (COLUMNS(* EXCLUDE (price))))
GROUP BY indicator_name
