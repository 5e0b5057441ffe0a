WITH RECURSIVE judged AS {{judged_rows}},
countries AS (
    SELECT batch_no, country, count(DISTINCT [
        cost_of_living_index, rent_index, groceries_index, restaurant_price_index, happiness_score, gdp_per_capita
    ]) AS indicator_sets
    FROM judged
    WHERE country IS NOT NULL
    GROUP BY ALL
),
batches AS (
    SELECT batch_no, row_number() OVER (ORDER BY batch_no) AS turn,
        count(*) FILTER (incomplete) AS null_rows,
        count(*) FILTER (overflow_list != []) AS overflow_rows,
        count(*) FILTER (loadable) AS loadable_rows,
        array(SELECT country FROM countries WHERE batch_no = judged.batch_no) AS named,
        array(SELECT country FROM countries WHERE batch_no = judged.batch_no AND indicator_sets > 1) AS torn
    FROM judged
    GROUP BY batch_no
),
-- The countries in the dimension after each turn.
loads AS (
    SELECT 0::BIGINT AS turn, 0::BIGINT AS conflicting_countries, true AS accepted,
        array(SELECT country FROM stored_countries) AS known
    UNION ALL
    SELECT batches.turn, len(torn) - len(list_intersect(torn, known)) AS conflicts,
        null_rows + overflow_rows + conflicts = 0 AS passes,
        if(passes, list_distinct(known || named), known)
    FROM loads
    JOIN batches ON batches.turn = loads.turn + 1
)
SELECT batch_no, null_rows, overflow_rows, conflicting_countries, accepted,
    if(accepted, loadable_rows, 0) AS facts_added, len(known) AS country_count
FROM loads
JOIN batches USING (turn)
