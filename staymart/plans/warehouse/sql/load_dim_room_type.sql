SELECT row_number() OVER (ORDER BY min(batch_no), room_type, room_shared, room_private) AS room_type_key,
    room_type, room_shared, room_private, min(batch_no) AS first_batch
FROM {{sound_rows}}
WHERE room_type IS NOT NULL
GROUP BY room_type, room_shared, room_private
