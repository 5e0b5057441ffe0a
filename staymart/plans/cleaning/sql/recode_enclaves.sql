SELECT stage_id, new_city AS city, new_country AS country,
    new_city IS DISTINCT FROM renamed.city OR new_country IS DISTINCT FROM renamed.country AS recoded
FROM (
    SELECT *,
        coalesce((SELECT min(donor_city) FROM country_proxies WHERE target_city = city), city) AS new_city,
        coalesce((SELECT donor_country FROM country_proxies WHERE target_country = country), country) AS new_country
    FROM staged_listings
) AS renamed
