WITH texts AS (
    SELECT room_type, COLUMNS('room_shared|room_private|host_is_superhost')::VARCHAR,
        if(contains(source_path, 'weekday'), 'weekday', 'weekend') AS day_type
    FROM raw_listings
),
counts AS (
    SELECT column_name, value, count(*) AS n
    FROM (UNPIVOT texts ON COLUMNS(*) INTO NAME column_name VALUE value)
    GROUP BY ALL
)
SELECT column_name, coalesce(sum(n), 0)::BIGINT AS value_count, count(value) AS distinct_count,
    first(value ORDER BY n DESC, value) AS top_value, coalesce(max(n), 0) AS top_count
FROM unnest(['room_type', 'room_shared', 'room_private', 'host_is_superhost', 'day_type']) AS listed (column_name)
LEFT JOIN counts USING (column_name)
GROUP BY column_name
