SELECT date_trunc('week', scraped_at)::DATE AS week_start, country, count(*) AS listing_count,
    (round(100 * sum(price) / count(*)) / 100)::DECIMAL(10, 2) AS avg_price
FROM {{facts}}
WHERE scraped_at IS NOT NULL
GROUP BY ALL
