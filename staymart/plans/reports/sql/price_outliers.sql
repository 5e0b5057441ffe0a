WITH fenced AS (
    SELECT stage_id, city, country, room_type, price,
        (quantile_cont(price::DOUBLE, 0.25) OVER alike)::DECIMAL(12, 4) AS q1,
        (quantile_cont(price::DOUBLE, 0.75) OVER alike)::DECIMAL(12, 4) AS q3
    FROM {{facts}}
    WINDOW alike AS (PARTITION BY city, country, room_type)
)
SELECT DISTINCT *, if(price < q1, 'low', 'high') AS outlier_side
FROM fenced
WHERE price NOT BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)
