SELECT source_path, count(*) AS listing_count,
    if(contains(source_path, 'weekday'), 'weekday', 'weekend') AS day_type,
    nullif(regexp_extract(lower(split(source_path, '/')[-1]), 'weekday|weekend'), '') AS named_day_type
FROM raw_listings
GROUP BY source_path
HAVING day_type IS DISTINCT FROM named_day_type
