WITH nearest AS (
    SELECT row_id, min({
        'distance': (l.lat - p.lat) * (l.lat - p.lat) + (l.lng - p.lng) * (l.lng - p.lng), 'id': place_id
    }).id AS place_id
    FROM raw_listings AS l
    JOIN places AS p ON NOT (isnan(l.lat) OR isnan(l.lng) OR isnan(p.lat) OR isnan(p.lng))
    GROUP BY row_id
)
SELECT row_id, place_id, place_name AS city, cc, country_name AS country
FROM raw_listings
LEFT JOIN nearest USING (row_id)
LEFT JOIN places USING (place_id)
LEFT JOIN country_codes ON alpha_2 = cc
