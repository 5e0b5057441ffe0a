SELECT city, country,
    count(*) FILTER (day_type = 'weekday') AS weekday_count,
    count(*) FILTER (day_type = 'weekend') AS weekend_count,
    avg(price) FILTER (day_type = 'weekday') AS weekday_price,
    avg(price) FILTER (day_type = 'weekend') AS weekend_price,
    weekend_price / nullif(weekday_price, 0) AS weekend_ratio
FROM {{facts}}
GROUP BY city, country
HAVING weekday_count + weekend_count > 0
