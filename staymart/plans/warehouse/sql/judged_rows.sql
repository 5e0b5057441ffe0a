-- Staged rows with the names of their null required columns and of their values that don't fit.
SELECT *,
    list_sort(list_filter([
        if(real_sum IS NULL, 'real_sum', NULL),
        if(room_shared IS NULL, 'room_shared', NULL),
        if(room_private IS NULL, 'room_private', NULL),
        if(host_is_superhost IS NULL, 'host_is_superhost', NULL),
        if(country IS NULL, 'country', NULL),
        if(city IS NULL, 'city', NULL),
        if(room_type IS NULL, 'room_type', NULL),
        if(day_type IS NULL, 'day_type', NULL)
    ], lambda name: name IS NOT NULL)) AS null_list,
    coalesce(overflows, []) AS overflow_list,
    real_sum IS NULL OR room_shared IS NULL OR room_private IS NULL OR host_is_superhost IS NULL AS incomplete,
    NOT incomplete AND overflows IS NULL AS sound,
    sound AND null_list = [] AS loadable
FROM staged_listings
LEFT JOIN (
    SELECT stage_id, list(column_name ORDER BY column_name) AS overflows
    FROM {{check_type_bounds}}
    GROUP BY stage_id
) USING (stage_id)
