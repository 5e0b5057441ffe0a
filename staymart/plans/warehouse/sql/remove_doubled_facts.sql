SELECT listing_key, min(listing_key) OVER copies AS kept_key, batch_no, city_key, price
FROM stored_facts
WINDOW copies AS (
    PARTITION BY batch_no, city_key, room_type_key, host_key, day_type_key,
        price, person_capacity, bedrooms, cleanliness_rating, guest_satisfaction_overall,
        dist, metro_dist, lat, lng, attr_index, attr_index_norm, rest_index, rest_index_norm
)
QUALIFY listing_key > kept_key
