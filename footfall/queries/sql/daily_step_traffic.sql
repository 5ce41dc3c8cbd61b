-- uses: fct_funnel
WITH totals AS (
    SELECT count(DISTINCT session_date) AS days,
           count(*) AS sessions_per_day,
           countif(viewed_product) AS product_view_sessions_per_day,
           countif(added_to_cart) AS cart_sessions_per_day,
           count(*) FILTER (added_shipping AND device_category = 'mobile')
               AS mobile_shipping_per_day
    FROM fct_funnel
)
SELECT days, round(COLUMNS('_per_day$') / nullif(days, 0))::BIGINT FROM totals
