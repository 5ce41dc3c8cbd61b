-- uses: daily_totals
WITH days AS (
    SELECT *, sessions_with_product_view AS views, sessions_with_cart AS carts,
           sessions_with_checkout AS checkouts, sessions_with_purchase AS purchases
    FROM daily_totals
),
unrounded AS (
    SELECT *,
           views / sessions AS product_view_rate,
           carts / nullif(views, 0) AS view_to_cart_rate,
           checkouts / nullif(carts, 0) AS cart_to_checkout_rate,
           purchases / nullif(checkouts, 0) AS checkout_to_purchase_rate,
           purchases / sessions AS session_conversion_rate,
           1 - cart_to_checkout_rate AS cart_abandonment_rate,
           1 - checkout_to_purchase_rate AS checkout_abandonment_rate,
           revenue / nullif(transactions, 0) AS average_order_value,
           revenue / users AS revenue_per_user,
           revenue / sessions AS revenue_per_session,
           items_sold / nullif(transactions, 0) AS items_per_order,
           revenue / nullif(lag(revenue, 7) OVER series, 0) - 1 AS revenue_wow_growth,
           users / lag(users, 7) OVER series - 1 AS users_wow_growth,
           new_users / nullif(lag(new_users, 7) OVER series, 0) - 1 AS new_users_wow_growth
    FROM days
    WINDOW series AS (ORDER BY event_date)
)
SELECT event_date, dayname(event_date) AS day_of_week, users, new_users, returning_users, sessions,
       transactions, revenue, items_sold, first_orders, repeat_orders, repeat_revenue,
       round((sessions / users)::DECIMAL(38, 10), 3)::DOUBLE AS sessions_per_user,
       round(COLUMNS('_rate$')::DECIMAL(38, 10), 4)::DOUBLE,
       round(COLUMNS('^average_|_per_')::DECIMAL(38, 10), 2)::DOUBLE,
       round((repeat_revenue / nullif(revenue, 0))::DECIMAL(38, 12), 4)::DOUBLE
           AS repeat_revenue_share,
       round((avg(revenue::DECIMAL(38, 2)) OVER week)::DECIMAL(38, 8), 2)::DOUBLE AS revenue_7d_avg,
       round((avg(sessions) OVER week)::DECIMAL(38, 8), 1)::DOUBLE AS sessions_7d_avg,
       round(COLUMNS('_growth$')::DECIMAL(38, 12), 4)::DOUBLE
FROM unrounded
WINDOW week AS (ORDER BY event_date ROWS 6 PRECEDING)
