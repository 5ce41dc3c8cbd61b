-- uses: fct_funnel
-- A row for each step that a session was seen to reach.
SELECT *, unnest(list_where(range(8), [session_started, viewed_product, added_to_cart, viewed_cart,
                                       began_checkout, added_shipping, added_payment, purchased]))
              AS step_order
FROM fct_funnel
