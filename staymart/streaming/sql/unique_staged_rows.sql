SELECT DISTINCT stage_id, batch_no, city, country, day_type, real_sum FROM staged_listings
