-- uses: stg_events, fct_sessions, fct_orders, dim_users
WITH first_week AS (
    SELECT e.* FROM stg_events e JOIN dim_users u USING (user_id)
    WHERE event_date - first_seen_date BETWEEN 0 AND 6
), left_in_cart AS (
    FROM first_week a
    WHERE event_name = 'add_to_cart' AND product_id IS NOT NULL AND NOT EXISTS (
        FROM first_week c
        WHERE c.user_id = a.user_id AND c.product_id = a.product_id
          AND c.event_name IN ('purchase', 'remove_from_cart')
          AND c.event_timestamp >= a.event_timestamp)
), early_orders AS (
    SELECT user_id, sum(order_value::DECIMAL(38, 6)) AS revenue
    FROM fct_orders JOIN dim_users USING (user_id)
    WHERE order_date - first_seen_date BETWEEN 0 AND 13
    GROUP BY user_id
)
SELECT u.user_id, first_seen_date,
       (SELECT coalesce(list_sort(list_distinct(list(product_category))), []) FROM first_week w
        WHERE w.user_id = u.user_id AND event_name = 'view_item') AS browsed_categories,
       (SELECT coalesce(list_sort(list_distinct(list(product_id))), []) FROM left_in_cart c
        WHERE c.user_id = u.user_id) AS cart_products,
       CASE WHEN acquisition_week + 13 <= last_day THEN EXISTS (
           FROM fct_sessions s
           WHERE s.user_id = u.user_id AND session_date - acquisition_week BETWEEN 7 AND 13)
       END AS retained_week_1,
       CASE WHEN first_seen_date + 13 <= last_day THEN o.user_id IS NOT NULL END AS converted_14d,
       CASE WHEN first_seen_date + 13 <= last_day THEN coalesce(o.revenue, 0)::DOUBLE
       END AS revenue_14d
FROM dim_users u LEFT JOIN early_orders o ON o.user_id = u.user_id,
     (SELECT max(session_date) AS last_day FROM fct_sessions)
