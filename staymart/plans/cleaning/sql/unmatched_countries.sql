SELECT country, count(DISTINCT row_id) AS listing_count,
    EXISTS (FROM cost_of_living WHERE country = enriched.country) AS in_cost,
    EXISTS (FROM happiness WHERE country = enriched.country) AS in_happiness,
    EXISTS (FROM country_proxies WHERE target_country = enriched.country) AS has_proxy
FROM {{enrich_listings}} AS enriched
WHERE happiness_score IS NULL
GROUP BY country
