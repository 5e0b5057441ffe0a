SELECT report_name, len(measures) AS row_count, len(measures) - list_count(measures) AS null_count,
    list_min(measures) AS min_measure, list_max(measures) AS max_measure
FROM (VALUES
    ('price_by_city_day_type', array(SELECT avg_price::DOUBLE FROM {{price_by_city_day_type}})),
    ('price_by_room_type', array(SELECT avg_price::DOUBLE FROM {{price_by_room_type}})),
    ('superhost_comparison', array(SELECT avg_price::DOUBLE FROM {{superhost_comparison}})),
    ('country_price_vs_indicators', array(SELECT avg_listing_price::DOUBLE FROM {{country_price_vs_indicators}})),
    ('price_per_guest_by_city', array(SELECT avg_price_per_guest::DOUBLE FROM {{price_per_guest_by_city}})),
    ('distance_price_correlation', array(SELECT dist_price_correlation FROM {{distance_price_correlation}})),
    ('warehouse_row_counts', array(SELECT fact_row_count::DOUBLE FROM {{warehouse_row_counts}}))
) AS reports (report_name, measures)
