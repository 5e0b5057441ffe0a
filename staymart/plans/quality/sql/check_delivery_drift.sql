WITH waiting AS {{waiting_facts}},
history AS (FROM stored_facts JOIN stored_cities USING (city_key) JOIN stored_countries USING (country_key)),
both_sides AS (
    SELECT batch_no, country, true AS is_new, price, person_capacity, guest_satisfaction_overall, dist
    FROM waiting
    UNION ALL
    SELECT deliveries.batch_no, country, false, price, person_capacity, guest_satisfaction_overall, dist
    FROM (SELECT DISTINCT batch_no, country FROM waiting) AS deliveries
    JOIN history USING (country)
),
observed AS (
    SELECT batch_no, country, is_new,
        unnest(['price', 'person_capacity', 'guest_satisfaction_overall', 'dist']) AS measure_name,
        unnest([price::DOUBLE, person_capacity, guest_satisfaction_overall, dist]) AS value
    FROM both_sides
),
shares AS (
    SELECT batch_no, country, measure_name,
        count(value) FILTER (is_new) OVER whole AS new_count,
        count(value) FILTER (NOT is_new) OVER whole AS stored_count,
        count(value) FILTER (is_new) OVER so_far AS new_so_far,
        count(value) FILTER (NOT is_new) OVER so_far AS stored_so_far
    FROM observed
    WINDOW whole AS (PARTITION BY batch_no, country, measure_name), so_far AS (whole ORDER BY value)
)
SELECT batch_no, country, measure_name, new_count, stored_count,
    max(abs(new_so_far / nullif(new_count, 0) - stored_so_far / nullif(stored_count, 0))) AS drift
FROM shares
GROUP BY ALL
