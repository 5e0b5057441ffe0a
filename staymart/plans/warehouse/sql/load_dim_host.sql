SELECT row_number() OVER (
        ORDER BY min(batch_no), host_is_superhost, is_multi_listing, is_business_listing
    ) AS host_key,
    host_is_superhost, is_multi_listing, is_business_listing, min(batch_no) AS first_batch
FROM {{sound_rows}}
GROUP BY host_is_superhost, is_multi_listing, is_business_listing
