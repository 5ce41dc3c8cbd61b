-- uses: fct_funnel
SELECT session_date, device_category, channel_group, country, user_type, count(*) AS sessions,
       countif(COLUMNS(['viewed_product', 'added_to_cart', 'began_checkout', 'added_shipping',
                        'added_payment', 'purchased']))::BIGINT,
       sum(session_revenue::DECIMAL(38, 2))::DOUBLE AS revenue
FROM fct_funnel
GROUP BY ALL
