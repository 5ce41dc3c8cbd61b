-- uses: funnel_overall, fct_funnel, fct_orders, fct_daily_kpis, fct_cohort_retention
-- uses: headline_kpis, all_segments
SELECT check_name, n::BIGINT AS violations, n = 0 AS passed
FROM (VALUES
    ('funnel_shrinks', (SELECT count(*) FILTER (dropped < 0) FROM funnel_overall)),
    ('purchase_has_cart', (SELECT count(*) FILTER (purchased > added_to_cart) FROM fct_funnel)),
    ('checkout_has_cart',
     (SELECT count(*) FILTER (began_checkout > added_to_cart) FROM fct_funnel)),
    ('orders_unique',
     (SELECT count(*) FROM (SELECT 1 FROM fct_orders GROUP BY transaction_id HAVING count(*) > 1))),
    ('sessions_unique',
     (SELECT count(*) FROM (SELECT 1 FROM fct_funnel GROUP BY session_id HAVING count(*) > 1))),
    ('no_negative_order', (SELECT count(*) FILTER (order_value < 0) FROM fct_orders)),
    ('days_in_window',
     (SELECT count(*) FILTER (event_date NOT BETWEEN DATE '2024-09-01' AND DATE '2024-11-30')
      FROM fct_daily_kpis)),
    ('enough_days', (SELECT if(count(*) > 80, 0, 1) FROM fct_daily_kpis)),
    ('week0_retention',
     (SELECT count(*) FILTER (week_index = 0 AND retention_rate IS DISTINCT FROM 1)
      FROM fct_cohort_retention)),
    ('orders_reconcile',
     (SELECT abs(transactions - (SELECT count(*) FROM fct_orders)) FROM headline_kpis)),
    ('segments_add_up',
     (SELECT abs(h.sessions - (SELECT ifnull(sum(s.sessions), 0) FROM all_segments s
                               WHERE dimension = 'device_category'))
      FROM headline_kpis h)),
    ('kpis_plausible',
     (SELECT if(session_conversion_rate > 0.001 AND session_conversion_rate < 0.15, 0, 1)
           + if(view_to_cart_rate > 0.02 AND view_to_cart_rate < 0.5, 0, 1)
           + if(cart_to_checkout_rate > 0.1 AND cart_to_checkout_rate < 0.9, 0, 1)
           + if(average_order_value > 10 AND average_order_value < 500, 0, 1)
           + if(sessions >= users, 0, 1)
      FROM headline_kpis))
) checks(check_name, n)
