-- uses: fct_funnel
WITH cells AS (
    SELECT channel_group, user_type, count(*) AS carts,
           round((1 - avg(began_checkout::INT))::DECIMAL(38, 10), 4)::DOUBLE AS rate
    FROM fct_funnel
    WHERE added_to_cart
    GROUP BY ALL
)
SELECT channel_group,
       max(if(user_type = 'New', carts, 0)) AS new_cart_sessions,
       max(if(user_type = 'Returning', carts, 0)) AS returning_cart_sessions,
       max(rate) FILTER (user_type = 'New' AND carts > 200) AS new_abandonment_rate,
       max(rate) FILTER (user_type = 'Returning' AND carts > 200) AS returning_abandonment_rate
FROM cells
GROUP BY ALL
