-- uses: stg_events, fct_sessions, fct_funnel, fct_orders, fct_product_performance, dim_users
-- uses: fct_daily_kpis, fct_cohort_retention
SELECT table_name, build_order::BIGINT AS build_order, row_count, width::BIGINT AS column_count
FROM (VALUES
    ('stg_events', 1, (SELECT count(*) FROM stg_events), 33),
    ('fct_sessions', 2, (SELECT count(*) FROM fct_sessions), 35),
    ('fct_funnel', 3, (SELECT count(*) FROM fct_funnel), 41),
    ('fct_orders', 4, (SELECT count(*) FROM fct_orders), 24),
    ('fct_product_performance', 5, (SELECT count(*) FROM fct_product_performance), 19),
    ('dim_users', 6, (SELECT count(*) FROM dim_users), 36),
    ('fct_daily_kpis', 7, (SELECT count(*) FROM fct_daily_kpis), 30),
    ('fct_cohort_retention', 8, (SELECT count(*) FROM fct_cohort_retention), 12)
) tables(table_name, build_order, row_count, width)
