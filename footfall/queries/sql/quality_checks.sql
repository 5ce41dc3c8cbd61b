-- uses: stg_events, fct_funnel, fct_orders
SELECT * FROM (VALUES
    ('events without a session id', (SELECT count(*) - count(ga_session_id) FROM stg_events)),
    ('duplicate transaction ids',
     (SELECT count(*) FROM (SELECT 1 FROM fct_orders GROUP BY transaction_id HAVING count(*) > 1))),
    ('orders with zero or null value',
     (SELECT count(*) FILTER (ifnull(order_value, 0) <= 0) FROM fct_orders)),
    ('purchases without an add_to_cart in the same session',
     (SELECT count(*) FILTER (purchased AND NOT added_to_cart) FROM fct_funnel)),
    ('checkouts without an add_to_cart in the same session',
     (SELECT count(*) FILTER (began_checkout AND NOT added_to_cart) FROM fct_funnel)),
    ('items missing a category',
     (SELECT count(product_id) FILTER (product_category IS NULL) FROM stg_events))
) checks(check_name, failing_rows)
