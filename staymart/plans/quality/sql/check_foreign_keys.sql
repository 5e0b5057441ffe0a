WITH facts AS {{facts}},
earliest AS (FROM {{sound_rows}} WHERE batch_no = (SELECT min(batch_no) FROM staged_listings)),
children AS (
    SELECT 'city_country' AS relationship, [country_key::VARCHAR] AS key FROM stored_cities
    UNION ALL SELECT 'fact_city', [city, country] FROM facts
    UNION ALL SELECT 'fact_room_type', [room_type, room_shared::VARCHAR, room_private::VARCHAR] FROM facts
    UNION ALL SELECT 'fact_host', [host_is_superhost, is_multi_listing, is_business_listing]::VARCHAR[] FROM facts
    UNION ALL SELECT 'fact_day_type', [day_type] FROM facts
),
parents AS (
    SELECT 'city_country' AS relationship, [country_key::VARCHAR] AS key FROM stored_countries
    UNION SELECT 'fact_city', [city, country] FROM stored_cities JOIN stored_countries USING (country_key)
    UNION SELECT 'fact_room_type', [room_type, room_shared::VARCHAR, room_private::VARCHAR] FROM earliest
    UNION SELECT 'fact_host', [host_is_superhost, is_multi_listing, is_business_listing]::VARCHAR[] FROM earliest
    UNION SELECT 'fact_day_type', [day_type] FROM earliest
)
SELECT relationship, count(children.key) AS checked_rows,
    count(children.key) FILTER (parents.key IS NULL) AS orphan_rows,
    count(DISTINCT children.key) FILTER (parents.key IS NULL) AS orphan_keys
FROM unnest(['city_country', 'fact_city', 'fact_room_type', 'fact_host', 'fact_day_type']) AS listed (relationship)
LEFT JOIN children USING (relationship)
LEFT JOIN parents USING (relationship, key)
GROUP BY relationship
