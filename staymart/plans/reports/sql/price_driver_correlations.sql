WITH pairs AS (
    FROM (
        SELECT country, price, COLUMNS('capacity|bedrooms|rating|overall|dist$|^(attr|rest)_index$')::DOUBLE
        FROM {{facts}}
    )
    UNPIVOT INCLUDE NULLS (value FOR measure_name IN (COLUMNS(* EXCLUDE (country, price))))
),
ranked AS (
    SELECT country, measure_name, value,
        (rank() OVER by_value + count(*) OVER by_value) / 2 AS x,
        (rank() OVER by_price + count(*) OVER by_price) / 2 AS y
    FROM pairs
    WINDOW by_value AS (PARTITION BY country, measure_name, value IS NULL ORDER BY value),
        by_price AS (PARTITION BY country, measure_name, value IS NULL ORDER BY price)
)
SELECT country, measure_name, count(value) AS pair_count,
    round(nullif(corr(x, y) FILTER (value IS NOT NULL), 'NaN'::DOUBLE), 6) AS rank_correlation
FROM ranked
GROUP BY country, measure_name
