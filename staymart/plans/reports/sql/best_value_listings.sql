SELECT city, country, day_type,
    (row_number() OVER (
        PARTITION BY city, country, day_type
        ORDER BY price_per_guest, guest_satisfaction_overall DESC NULLS LAST, stage_id
    ))::INTEGER AS value_rank,
    stage_id, price_per_guest, guest_satisfaction_overall
FROM (
    SELECT DISTINCT *, (round((1000 * price) / (10 * person_capacity)) / 100)::DECIMAL(12, 2) AS price_per_guest
    FROM {{facts}}
    WHERE price > 0 AND person_capacity > 0
)
QUALIFY value_rank <= 10
