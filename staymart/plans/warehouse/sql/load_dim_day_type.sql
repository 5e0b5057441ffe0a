SELECT row_number() OVER (ORDER BY min(batch_no), day_type) AS day_type_key, day_type, min(batch_no) AS first_batch
FROM {{sound_rows}}
WHERE day_type IS NOT NULL
GROUP BY day_type
