-- uses: fct_funnel
-- The funnel of every segment of every dimension, however small.
WITH as_text AS (
    SELECT session_id,
           COLUMNS(['device_category', 'operating_system', 'browser', 'country', 'channel_group',
                    'source_medium', 'source', 'medium', 'campaign', 'user_type',
                    'primary_category', 'price_band', 'day_of_week', 'day_part', 'session_hour',
                    'is_weekend'])::VARCHAR
    FROM fct_funnel
),
memberships AS (
    SELECT * FROM as_text
    UNPIVOT INCLUDE NULLS (segment FOR dimension IN (COLUMNS(* EXCLUDE (session_id))))
),
counted AS (
    SELECT dimension, segment, count(*) AS sessions, count(DISTINCT user_id) AS users,
           countif(COLUMNS(['viewed_product', 'added_to_cart', 'viewed_cart', 'began_checkout',
                            'added_shipping', 'added_payment', 'purchased']))::BIGINT,
           sum(session_revenue::DECIMAL(38, 2))::DOUBLE AS revenue
    FROM memberships JOIN fct_funnel USING (session_id)
    GROUP BY ALL
)
SELECT *,
       viewed_product / sessions AS product_view_rate,
       added_to_cart / nullif(viewed_product, 0) AS view_to_cart_rate,
       began_checkout / nullif(added_to_cart, 0) AS cart_to_checkout_rate,
       added_payment / nullif(added_shipping, 0) AS shipping_to_payment_rate,
       purchased / nullif(began_checkout, 0) AS checkout_to_purchase_rate,
       purchased / sessions AS session_conversion_rate,
       1 - cart_to_checkout_rate AS cart_abandonment_rate,
       1 - checkout_to_purchase_rate AS checkout_abandonment_rate,
       revenue / sessions AS revenue_per_session
FROM counted
