-- uses: product_funnel
WITH categories AS (
    SELECT product_category, count(*) AS products,
           sum(COLUMNS(['sessions_viewed', 'sessions_added', 'orders', 'units_sold']))::BIGINT,
           sum(revenue::DECIMAL(38, 2))::DOUBLE AS revenue,
           avg(avg_price::DECIMAL(38, 2)) AS price,
           nullif(sum(sessions_viewed), 0) AS views
    FROM product_funnel
    GROUP BY ALL
)
SELECT * EXCLUDE (price, views),
       round((sessions_added / views)::DECIMAL(38, 10), 4)::DOUBLE AS view_to_cart_rate,
       round((orders / views)::DECIMAL(38, 10), 4)::DOUBLE AS view_to_order_rate,
       round(price::DECIMAL(38, 10), 2)::DOUBLE AS avg_price,
       round((revenue / views)::DECIMAL(38, 10), 2)::DOUBLE AS revenue_per_view_session
FROM categories
