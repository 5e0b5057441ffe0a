WITH located AS (FROM raw_listings JOIN {{geocode_listings}} USING (row_id)),
mains AS (
    SELECT source_path, country AS main_country
    FROM located
    WHERE country IS NOT NULL
    GROUP BY source_path, country
    QUALIFY row_number() OVER (PARTITION BY source_path ORDER BY count(*) DESC, country) = 1
)
SELECT source_path, count(*) AS listing_count, count(*) FILTER (place_id IS NULL) AS unplaced_count,
    count(DISTINCT city) AS city_count, count(DISTINCT country) AS country_count, main_country,
    count(*) FILTER (country != main_country) AS foreign_count
FROM located
LEFT JOIN mains USING (source_path)
GROUP BY source_path, main_country
