-- uses: fct_funnel, fct_orders, dim_users
WITH visits AS (
    SELECT count(*) AS sessions, count(*) FILTER (viewed_product) AS views,
           count(*) FILTER (added_to_cart) AS carts, count(*) FILTER (began_checkout) AS checkouts,
           count(*) FILTER (purchased) AS purchases
    FROM fct_funnel
),
sales AS (
    SELECT count(*) AS transactions, sum(order_value::DECIMAL(38, 6)) AS earned,
           ifnull(sum(order_value::DECIMAL(38, 6)) FILTER (order_seq > 1), 0) AS earned_again,
           sum(item_count) AS items
    FROM fct_orders
),
people AS (
    SELECT count(*) AS users, count(*) FILTER (is_returning_user) AS returning_users,
           count(*) FILTER (is_customer) AS buyers, count(*) FILTER (is_repeat_customer) AS regulars
    FROM dim_users
),
unrounded AS (
    SELECT *,
           views / nullif(sessions, 0) AS product_view_rate,
           carts / nullif(views, 0) AS view_to_cart_rate,
           checkouts / nullif(carts, 0) AS cart_to_checkout_rate,
           purchases / nullif(checkouts, 0) AS checkout_to_purchase_rate,
           purchases / nullif(sessions, 0) AS session_conversion_rate,
           1 - cart_to_checkout_rate AS cart_abandonment_rate,
           1 - checkout_to_purchase_rate AS checkout_abandonment_rate,
           earned / nullif(transactions, 0) AS average_order_value,
           earned / nullif(users, 0) AS revenue_per_user,
           earned / nullif(sessions, 0) AS revenue_per_session,
           items / nullif(transactions, 0) AS items_per_order
    FROM visits, sales, people
)
SELECT users, sessions, returning_users, transactions, round(earned, 2)::DOUBLE AS revenue,
       round((sessions / nullif(users, 0))::DECIMAL(38, 10), 3)::DOUBLE AS sessions_per_user,
       round(COLUMNS('_rate$')::DECIMAL(38, 10), 4)::DOUBLE,
       round(COLUMNS('^average_|_per_')::DECIMAL(38, 10), 2)::DOUBLE,
       round((returning_users / nullif(users, 0))::DECIMAL(38, 10), 4)::DOUBLE
           AS returning_user_rate,
       round((regulars / nullif(buyers, 0))::DECIMAL(38, 10), 4)::DOUBLE AS repeat_purchase_rate,
       round((earned_again / nullif(earned, 0))::DECIMAL(38, 12), 4)::DOUBLE AS repeat_revenue_share
FROM unrounded
