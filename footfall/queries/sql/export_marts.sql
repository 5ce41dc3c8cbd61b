-- uses: fct_daily_kpis, fct_cohort_retention, fct_product_performance, fct_orders
-- uses: funnel_daily_segments, acquisition_quality, all_segments
WITH records(mart_name, revenue) AS (
    SELECT 'fct_daily_kpis', revenue FROM fct_daily_kpis
    UNION ALL SELECT 'fct_cohort_retention', revenue FROM fct_cohort_retention
    UNION ALL SELECT 'fct_product_performance', revenue FROM fct_product_performance
    UNION ALL SELECT 'fct_orders', order_value FROM fct_orders
    UNION ALL SELECT 'fct_funnel_daily_segments', revenue FROM funnel_daily_segments
    UNION ALL SELECT 'funnel_by_' || dimension, revenue FROM all_segments
    UNION ALL SELECT 'acquisition_quality', revenue FROM acquisition_quality
              WHERE level = 'source_medium'
),
marts(mart_name, width) AS (
    VALUES ('fct_daily_kpis', 30), ('fct_cohort_retention', 12), ('fct_product_performance', 19),
           ('fct_orders', 24), ('fct_funnel_daily_segments', 13), ('acquisition_quality', 22),
           ('funnel_by_device_category', 21), ('funnel_by_channel_group', 21),
           ('funnel_by_country', 21), ('funnel_by_user_type', 21), ('funnel_by_price_band', 21),
           ('funnel_by_day_part', 21)
)
SELECT marts.mart_name, count(records.mart_name) AS row_count, width::BIGINT AS column_count,
       ifnull(sum(revenue::DECIMAL(38, 6)), 0)::DOUBLE AS revenue_total
FROM marts LEFT JOIN records ON records.mart_name = marts.mart_name
GROUP BY ALL
