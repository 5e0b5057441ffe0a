SELECT lat, lng, room_type, person_capacity,
    count(*) FILTER (day_type = 'weekday') AS weekday_count,
    count(*) FILTER (day_type = 'weekend') AS weekend_count,
    avg(price) FILTER (day_type = 'weekday') AS weekday_price,
    avg(price) FILTER (day_type = 'weekend') AS weekend_price
FROM {{facts}}
WHERE lat IS NOT NULL AND lng IS NOT NULL
GROUP BY lat, lng, room_type, person_capacity
HAVING weekday_count > 0 AND weekend_count > 0
