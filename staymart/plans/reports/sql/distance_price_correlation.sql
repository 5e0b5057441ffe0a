SELECT city, country,
    if(min(price) < max(price) AND min(km) < max(km), round(corr(km, price), 3), NULL) AS dist_price_correlation
FROM (SELECT *, coalesce(dist, 0) AS km FROM {{facts}})
GROUP BY city, country
ORDER BY dist_price_correlation NULLS FIRST, city, country
