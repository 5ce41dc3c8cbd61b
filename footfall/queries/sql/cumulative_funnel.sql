-- uses: funnel_steps
WITH observed AS (
    SELECT session_id, user_id,
           list_where(range(1, 8), [viewed_product, added_to_cart, viewed_cart, began_checkout,
                                    added_shipping, added_payment, purchased]) AS steps
    FROM funnel_steps
)
SELECT session_id, user_id, ifnull(list_max(steps), 0) AS furthest_step,
       furthest_step >= 1 AS viewed_product, furthest_step >= 2 AS added_to_cart,
       furthest_step >= 3 AS viewed_cart, furthest_step >= 4 AS began_checkout,
       furthest_step >= 5 AS added_shipping, furthest_step >= 6 AS added_payment,
       furthest_step >= 7 AS purchased,
       furthest_step - len(steps) AS implied_steps
FROM observed
