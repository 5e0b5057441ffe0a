SELECT count(*) AS pair_count, count(DISTINCT country) AS country_count,
    avg(happiness_score) FILTER (NOT isnan(happiness_score)) AS avg_happiness_score,
    avg(gdp_per_capita) FILTER (NOT isnan(gdp_per_capita)) AS avg_gdp_per_capita
FROM {{paired_indicators}}
