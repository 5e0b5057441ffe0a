WITH RECURSIVE dense AS (
    SELECT floor(lat * 200)::INTEGER AS cell_y, floor(lng * 200)::INTEGER AS cell_x, count(*) AS listing_count
    FROM {{facts}}
    WHERE lat IS NOT NULL AND lng IS NOT NULL
    GROUP BY ALL
    HAVING count(*) >= 4
),
reached AS (
    SELECT *, cell_y AS y, cell_x AS x, listing_count AS n FROM dense
    UNION
    SELECT reached.cell_y, reached.cell_x, reached.listing_count, dense.*
    FROM reached
    JOIN dense ON dense.cell_y BETWEEN y - 1 AND y + 1 AND dense.cell_x BETWEEN x - 1 AND x + 1
)
SELECT cell_y, cell_x, listing_count, min([y, x])[1] AS hotspot_y, min([y, x])[2] AS hotspot_x,
    sum(n)::BIGINT AS hotspot_listings
FROM reached
GROUP BY ALL
