SELECT host_is_superhost, (round(100 * sum(price) / count(*)) / 100)::DECIMAL(10, 2) AS avg_price,
    (round(100 * sum(guest_satisfaction_overall) / nullif(count(guest_satisfaction_overall), 0)) / 100)
        ::DECIMAL(5, 2) AS avg_satisfaction,
    count(*) AS listing_count
FROM {{facts}}
GROUP BY host_is_superhost
