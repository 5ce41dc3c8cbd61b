-- uses: first_touch_attribution, funnel_steps, fct_orders
WITH steps AS (
    SELECT user_id,
           countif(added_to_cart)::BIGINT AS sessions_with_cart,
           countif(began_checkout)::BIGINT AS sessions_with_checkout,
           countif(purchased)::BIGINT AS sessions_with_purchase
    FROM funnel_steps
    GROUP BY ALL
),
bought AS (
    SELECT user_id, count(*) AS n, round(sum(order_value::DECIMAL(38, 6)), 2) AS spent,
           sum(item_count) AS items, list(order_date ORDER BY order_seq) AS dates
    FROM fct_orders
    GROUP BY ALL
)
SELECT u.* EXCLUDE (lifespan_days), steps.* EXCLUDE (user_id),
       ifnull(n, 0) AS total_orders,
       ifnull(spent, 0)::DOUBLE AS total_revenue,
       ifnull(items, 0)::BIGINT AS total_items_bought,
       list_min(dates) AS first_purchase_date,
       dates[2] AS second_purchase_date,
       list_max(dates) AS last_purchase_date,
       round((spent / n)::DECIMAL(38, 10), 2)::DOUBLE AS average_order_value,
       round((items / n)::DECIMAL(38, 10), 2)::DOUBLE AS items_per_order,
       first_purchase_date - first_seen_date AS days_to_first_purchase,
       second_purchase_date - first_purchase_date AS days_to_second_purchase,
       lifespan_days,
       total_sessions > 1 AS is_returning_user,
       total_orders > 0 AS is_customer,
       total_orders > 1 AS is_repeat_customer,
       CASE WHEN is_repeat_customer THEN 'Repeat customer'
            WHEN is_customer THEN 'One time customer'
            WHEN sessions_with_checkout > 0 THEN 'Checkout abandoner'
            WHEN sessions_with_cart > 0 THEN 'Cart abandoner'
            WHEN total_product_views > 0 THEN 'Browser'
            ELSE 'Bounced' END AS lifecycle_segment
FROM first_touch_attribution u JOIN steps USING (user_id) LEFT JOIN bought USING (user_id)
