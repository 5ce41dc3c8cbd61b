-- uses: fct_funnel, fct_orders
WITH traffic AS (
    SELECT session_date AS event_date,
           count(DISTINCT user_id) AS users,
           count(DISTINCT if(session_seq = 1, user_id, NULL)) AS new_users,
           count(DISTINCT if(session_seq > 1, user_id, NULL)) AS returning_users,
           count(*) AS sessions,
           countif(viewed_product)::BIGINT AS sessions_with_product_view,
           countif(added_to_cart)::BIGINT AS sessions_with_cart,
           countif(began_checkout)::BIGINT AS sessions_with_checkout,
           countif(purchased)::BIGINT AS sessions_with_purchase,
           sum(COLUMNS(['pageviews', 'products_viewed']))::BIGINT
    FROM fct_funnel
    GROUP BY ALL
)
SELECT traffic.*,
       count(transaction_id) AS transactions,
       round(sum(ifnull(order_value, 0)::DECIMAL(38, 6)), 2)::DOUBLE AS revenue,
       sum(ifnull(item_count, 0))::BIGINT AS items_sold,
       count(*) FILTER (order_seq = 1) AS first_orders,
       count(*) FILTER (order_seq > 1) AS repeat_orders,
       round(sum(if(order_seq > 1, ifnull(order_value, 0), 0)::DECIMAL(38, 6)), 2)::DOUBLE
           AS repeat_revenue
FROM traffic LEFT JOIN fct_orders ON order_date = event_date
GROUP BY ALL
