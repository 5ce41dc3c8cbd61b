-- uses: fct_funnel
SELECT products_viewed, count(*) AS sessions,
       round(avg(added_to_cart::INT)::DECIMAL(38, 10), 4)::DOUBLE AS view_to_cart_rate,
       round(avg(purchased::INT)::DECIMAL(38, 10), 4)::DOUBLE AS session_conversion_rate
FROM fct_funnel
WHERE viewed_product
GROUP BY ALL
HAVING sessions > 500
