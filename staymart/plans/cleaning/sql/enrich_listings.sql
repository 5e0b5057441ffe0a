SELECT row_id, if(contains(source_path, 'weekday'), 'weekday', 'weekend') AS day_type, city, country,
    indicators.* EXCLUDE (country)
FROM raw_listings
JOIN {{geocode_listings}} USING (row_id)
LEFT JOIN {{paired_indicators}} AS indicators USING (country)
