-- Sound rows in their warehouse types. Going through text gives a double's shortest decimal form.
SELECT stage_id, batch_no, scraped_at, loadable,
    country, city, room_type, room_shared, room_private, host_is_superhost,
    coalesce(multi = 1, false) AS is_multi_listing,
    coalesce(biz = 1, false) AS is_business_listing,
    day_type,
    try_cast(real_sum::VARCHAR AS DECIMAL(10, 2)) AS price,
    try_cast(person_capacity::VARCHAR AS DECIMAL(4, 1)) AS person_capacity,
    bedrooms,
    try_cast(cleanliness_rating::VARCHAR AS DECIMAL(4, 2)) AS cleanliness_rating,
    try_cast(guest_satisfaction_overall::VARCHAR AS DECIMAL(5, 2)) AS guest_satisfaction_overall,
    try_cast(COLUMNS('^(metro_)?dist$')::VARCHAR AS DECIMAL(8, 4)),
    try_cast(lat::VARCHAR AS DECIMAL(9, 6)) AS lat,
    try_cast(lng::VARCHAR AS DECIMAL(9, 6)) AS lng,
    try_cast(COLUMNS('^(attr|rest)_index')::VARCHAR AS DECIMAL(10, 4)),
    try_cast(COLUMNS('^(cost_of_living|rent|groceries|restaurant_price)_index')::VARCHAR AS DECIMAL(6, 2)),
    try_cast(happiness_score::VARCHAR AS DECIMAL(5, 3)) AS happiness_score,
    try_cast(gdp_per_capita::VARCHAR AS DECIMAL(6, 3)) AS gdp_per_capita,
    [
        judged.cost_of_living_index, judged.rent_index, judged.groceries_index,
        judged.restaurant_price_index, judged.happiness_score, judged.gdp_per_capita
    ] AS indicator_set
FROM {{judged_rows}} AS judged
WHERE sound
