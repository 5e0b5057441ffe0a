WITH listed AS (
    SELECT 'cost_of_living' AS ranking, country FROM cost_of_living
    UNION SELECT 'happiness', country FROM happiness
),
wanted AS (
    SELECT country, unnest(['cost_of_living', 'happiness']) AS ranking, count(*) AS listing_count
    FROM {{geocode_listings}}
    WHERE country IS NOT NULL
    GROUP BY country
)
SELECT country, ranking, listing_count, first(offer ORDER BY edits, offer) FILTER (edits <= 1) AS suggested_name
FROM (
    -- The edit distance counts bytes, so both names are first rewritten with one ASCII character per letter.
    SELECT wanted.*, listed.country AS offer,
        split(lower(trim(regexp_extract(wanted.country, '^[^,(]*'))), '') AS a,
        split(lower(trim(regexp_extract(listed.country, '^[^,(]*'))), '') AS b,
        levenshtein(
            array_to_string([chr(list_position(a || b, letter)) FOR letter IN a], ''),
            array_to_string([chr(list_position(a || b, letter)) FOR letter IN b], '')
        ) AS edits
    FROM (FROM wanted ANTI JOIN listed USING (country, ranking)) AS wanted
    LEFT JOIN listed USING (ranking)
)
GROUP BY country, ranking, listing_count
