WITH present AS (
    SELECT count(COLUMNS('^(room_type|day_type|city|country)$')),
        count(nullif(
            COLUMNS(* EXCLUDE (stage_id, batch_no, scraped_at, room_type, day_type, city, country))::DOUBLE,
            'NaN'::DOUBLE
        ))
    FROM staged_listings
)
SELECT column_name, (SELECT count(*) FROM staged_listings) - n AS null_count
FROM (UNPIVOT present ON COLUMNS(*) INTO NAME column_name VALUE n)
