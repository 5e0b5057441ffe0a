WITH gaps AS (
    SELECT batch_no, coalesce(isnan(real_sum), true) AS real_sum,
        COLUMNS('^(room_.*|host_is_superhost|country|city|day_type)$') IS NULL
    FROM staged_listings
)
SELECT batch_no, column_name, count(*) AS row_count, count(*) FILTER (missing) AS null_count,
    null_count > 0 AND column_name NOT IN ('country', 'city', 'room_type', 'day_type') AS breaks_load
FROM (UNPIVOT gaps ON COLUMNS(* EXCLUDE (batch_no)) INTO NAME column_name VALUE missing)
GROUP BY batch_no, column_name
