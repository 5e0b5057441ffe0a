WITH measured AS (
    SELECT row_id, l.lat, l.lng,
        sqrt(min((l.lat - p.lat) * (l.lat - p.lat) + (l.lng - p.lng) * (l.lng - p.lng))) AS distance,
        sqrt(min((l.lng - p.lat) * (l.lng - p.lat) + (l.lat - p.lng) * (l.lat - p.lng))) AS if_swapped
    FROM raw_listings AS l, places AS p
    WHERE NOT isnan(l.lat + l.lng) AND NOT isnan(p.lat + p.lng)
    GROUP BY ALL
)
SELECT row_id, lat, lng, distance,
    CASE WHEN lat = 0 AND lng = 0 THEN 'zero' WHEN if_swapped <= 0.5 THEN 'swapped' ELSE 'remote' END AS likely_cause
FROM measured
WHERE distance > 0.5
