-- Each ratio is first rounded to whole ten-millionths.
SELECT city, (round(sum(ratio) / (1e5 * count(ratio))) / 100)::DECIMAL(12, 2) AS avg_price_per_guest
FROM (
    SELECT city, (price * 100)::HUGEINT * 1000000 AS top, nullif((person_capacity * 10)::HUGEINT, 0) AS bottom,
        sign(top) * sign(bottom) * ((2 * abs(top) + abs(bottom)) // (2 * abs(bottom))) AS ratio
    FROM {{facts}}
)
GROUP BY city
ORDER BY avg_price_per_guest DESC NULLS LAST, city
