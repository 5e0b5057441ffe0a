SELECT table_end, (row_number() OVER (PARTITION BY table_end ORDER BY row_id))::INTEGER AS ordinal,
    CASE
        WHEN typeof(COLUMNS(* EXCLUDE (table_end))) != 'DOUBLE'
            OR COLUMNS(* EXCLUDE (table_end))::VARCHAR NOT LIKE '%nan'
        THEN COLUMNS(* EXCLUDE (table_end))
    END
FROM (
    (SELECT 'head' AS table_end, * FROM raw_listings ORDER BY row_id LIMIT 5)
    UNION ALL
    (SELECT 'tail', * FROM raw_listings ORDER BY row_id DESC LIMIT 5)
)
