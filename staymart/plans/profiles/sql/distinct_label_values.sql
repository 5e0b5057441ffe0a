SELECT 'room_type' AS column_name, room_type AS label_value FROM staged_listings
UNION
SELECT 'country', country FROM staged_listings
