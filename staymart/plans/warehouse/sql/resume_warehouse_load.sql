SELECT batch_no, country, count(*) AS listing_count, sum(price)::DECIMAL(20, 2) AS total_price
FROM {{facts}}
GROUP BY ALL
