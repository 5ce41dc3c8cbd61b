-- uses: fct_orders
WITH amounts AS (
    SELECT order_value::DECIMAL(30, 6) AS reported, item_revenue_sum::DECIMAL(30, 6) AS itemised
    FROM fct_orders
)
SELECT count(*) AS orders,
       count(*) FILTER (abs(reported - itemised) > 0.01) AS orders_with_gap,
       round(sum(reported), 2)::DOUBLE AS reported_revenue,
       round(sum(itemised), 2)::DOUBLE AS item_level_revenue,
       round(sum(reported) - sum(itemised), 2)::DOUBLE AS gap
FROM amounts
