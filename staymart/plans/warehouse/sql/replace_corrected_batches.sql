WITH corrected AS (SELECT batch_no FROM staged_listings INTERSECT SELECT batch_no FROM stored_batches),
all_facts AS (
    SELECT batch_no, country, city, price, true AS is_old, batch_no NOT IN (FROM corrected) AS is_new
    FROM stored_facts
    LEFT JOIN stored_cities USING (city_key)
    LEFT JOIN stored_countries USING (country_key)
    UNION ALL
    SELECT batch_no, country, city, price, false, true FROM {{facts}} WHERE batch_no IN (FROM corrected)
)
SELECT batch_no, country, city,
    count(*) FILTER (is_old) AS old_count,
    coalesce(sum(price) FILTER (is_old), 0)::DECIMAL(20, 2) AS old_total,
    count(*) FILTER (is_new) AS new_count,
    coalesce(sum(price) FILTER (is_new), 0)::DECIMAL(20, 2) AS new_total
FROM all_facts
GROUP BY batch_no, country, city
