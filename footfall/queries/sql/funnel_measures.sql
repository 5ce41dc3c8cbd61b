-- uses: selected_sessions, fct_funnel
WITH counted AS (
    SELECT filter_id, channel_group, count(*) AS sessions,
           countif(COLUMNS(['viewed_product', 'added_to_cart', 'began_checkout', 'added_shipping',
                            'added_payment', 'purchased']))::BIGINT
    FROM selected_sessions
    GROUP BY ALL
),
site AS (
    SELECT filter_id, avg(purchased::INT) AS session_conversion_all_segments
    FROM report_filters, fct_funnel
    WHERE (date_from IS NULL OR session_date >= date_from)
      AND (date_to IS NULL OR session_date <= date_to)
    GROUP BY ALL
)
SELECT counted.*,
       viewed_product / sessions AS product_view_rate,
       added_to_cart / nullif(viewed_product, 0) AS view_to_cart_rate,
       began_checkout / nullif(added_to_cart, 0) AS cart_to_checkout_rate,
       added_shipping / nullif(began_checkout, 0) AS checkout_to_shipping_rate,
       added_payment / nullif(added_shipping, 0) AS shipping_to_payment_rate,
       purchased / nullif(added_payment, 0) AS payment_to_purchase_rate,
       purchased / nullif(began_checkout, 0) AS checkout_to_purchase_rate,
       purchased / sessions AS session_conversion_rate,
       1 - cart_to_checkout_rate AS cart_abandonment_rate,
       1 - checkout_to_purchase_rate AS checkout_abandonment_rate,
       session_conversion_all_segments,
       session_conversion_rate - session_conversion_all_segments AS session_conversion_gap
FROM counted JOIN site USING (filter_id)
