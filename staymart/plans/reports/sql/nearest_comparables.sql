WITH listings AS (
    SELECT DISTINCT stage_id, price, room_type, day_type,
        (lat * 1000000)::BIGINT AS y, (lng * 1000000)::BIGINT AS x
    FROM {{facts}}
    WHERE lat IS NOT NULL AND lng IS NOT NULL
),
comparables AS (
    SELECT own.stage_id, other.stage_id AS other_id, other.price AS other_price,
        (own.y - other.y) * (own.y - other.y) + (own.x - other.x) * (own.x - other.x) AS distance
    FROM listings AS own
    JOIN listings AS other USING (room_type, day_type)
    WHERE own.stage_id != other.stage_id AND distance <= 10000 * 10000
    QUALIFY row_number() OVER (PARTITION BY own.stage_id ORDER BY distance, other_id) <= 5
)
SELECT stage_id, price, count(other_id)::INTEGER AS comparable_count,
    first(other_id ORDER BY distance, other_id) AS nearest_stage_id, avg(other_price) AS comparable_price
FROM listings
LEFT JOIN comparables USING (stage_id)
GROUP BY stage_id, price
