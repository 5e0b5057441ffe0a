SELECT *, if(
    mean_value IS NULL, NULL, rank() OVER (PARTITION BY indicator_name ORDER BY round(mean_value, 9) DESC NULLS LAST)
)::INTEGER AS country_rank
FROM (
    SELECT indicator_name, country, avg(value) FILTER (NOT isnan(value)) AS mean_value
    FROM {{paired_indicators}}
    UNPIVOT INCLUDE NULLS (value FOR indicator_name IN (happiness_score, gdp_per_capita))
    GROUP BY ALL
)
