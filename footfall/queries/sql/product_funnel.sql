-- uses: stg_events
WITH products AS (
    SELECT product_id,
           min(COLUMNS(['product_name', 'product_category'])),
           round(avg(price::DECIMAL(38, 6))::DECIMAL(38, 10), 2)::DOUBLE AS avg_price,
           count(DISTINCT if(event_name = 'view_item', session_id, NULL)) AS sessions_viewed,
           count(DISTINCT if(event_name = 'add_to_cart', session_id, NULL)) AS sessions_added,
           count(DISTINCT if(event_name = 'remove_from_cart', session_id, NULL))
               AS sessions_removed,
           count(DISTINCT if(event_name = 'begin_checkout', session_id, NULL)) AS sessions_checkout,
           count(DISTINCT if(event_name = 'purchase', transaction_id, NULL)) AS orders,
           sum(if(event_name = 'purchase', ifnull(quantity, 0), 0))::BIGINT AS units_sold,
           round(sum(if(event_name = 'purchase', ifnull(item_revenue, 0), 0)::DECIMAL(38, 6)), 2)
               ::DOUBLE AS revenue
    FROM stg_events
    WHERE product_id IS NOT NULL
    GROUP BY ALL
),
rates AS (
    SELECT product_id,
           sessions_added / nullif(sessions_viewed, 0) AS view_to_cart_rate,
           orders / nullif(sessions_added, 0) AS cart_to_order_rate,
           orders / nullif(sessions_viewed, 0) AS view_to_order_rate,
           sessions_removed / nullif(sessions_added, 0) AS cart_removal_rate
    FROM products
)
SELECT products.*, round(COLUMNS('_rate$')::DECIMAL(38, 10), 4)::DOUBLE
FROM products JOIN rates USING (product_id)
