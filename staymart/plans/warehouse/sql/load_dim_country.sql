SELECT *, false AS is_new, false AS has_conflict FROM stored_countries
UNION ALL
SELECT (SELECT coalesce(max(country_key), 0) FROM stored_countries)
        + row_number() OVER (ORDER BY first_batch, country),
    * EXCLUDE (first_batch, indicator_sets), true, indicator_sets > 1
FROM {{staged_countries}}
ANTI JOIN stored_countries USING (country)
