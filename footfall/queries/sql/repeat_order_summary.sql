-- uses: fct_orders
WITH valued AS (
    SELECT order_seq > 1 AS again, order_value::DECIMAL(38, 6) AS amount, days_since_previous_order
    FROM fct_orders
)
SELECT count(*) AS orders, count(*) FILTER (again) AS repeat_orders,
       round(avg(again::INT)::DECIMAL(38, 10), 4)::DOUBLE AS repeat_order_share,
       round((sum(if(again, amount, NULL)) / nullif(sum(amount), 0))::DECIMAL(38, 12), 4)::DOUBLE
           AS repeat_revenue_share,
       round(avg(if(again, NULL, amount))::DECIMAL(38, 10), 2)::DOUBLE AS aov_first_order,
       round(avg(if(again, amount, NULL))::DECIMAL(38, 10), 2)::DOUBLE AS aov_repeat_order,
       median(days_since_previous_order) AS median_days_between_orders
FROM valued
