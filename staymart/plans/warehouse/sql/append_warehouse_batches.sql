WITH sound AS {{sound_rows}},
arrivals AS (
    SELECT 'country' AS dimension, min(batch_no) AS batch_no
    FROM sound ANTI JOIN stored_countries USING (country)
    WHERE country IS NOT NULL
    GROUP BY country
    UNION ALL
    SELECT 'city', min(batch_no)
    FROM sound ANTI JOIN (FROM stored_cities JOIN stored_countries USING (country_key)) USING (city, country)
    WHERE city IS NOT NULL AND country IS NOT NULL
    GROUP BY city, country
    UNION ALL SELECT 'room_type', first_batch FROM {{load_dim_room_type}}
    UNION ALL SELECT 'host', first_batch FROM {{load_dim_host}}
    UNION ALL SELECT 'day_type', first_batch FROM {{load_dim_day_type}}
),
batches AS (
    SELECT batch_no, count(*) AS staged_rows,
        count(*) FILTER (NOT sound) AS quarantined_rows, count(*) FILTER (loadable) AS facts_added
    FROM {{judged_rows}}
    GROUP BY batch_no
)
SELECT batch_no, staged_rows, quarantined_rows,
    count(*) FILTER (dimension = 'country') AS new_countries,
    count(*) FILTER (dimension = 'city') AS new_cities,
    count(*) FILTER (dimension = 'room_type') AS new_room_types,
    count(*) FILTER (dimension = 'host') AS new_hosts,
    count(*) FILTER (dimension = 'day_type') AS new_day_types,
    facts_added,
    (sum(facts_added) OVER (ORDER BY batch_no))::BIGINT AS facts_total
FROM batches
LEFT JOIN arrivals USING (batch_no)
GROUP BY batch_no, staged_rows, quarantined_rows, facts_added
