-- uses: dim_users
SELECT acquisition_channel,
       countif(is_customer)::BIGINT AS customers,
       countif(is_repeat_customer)::BIGINT AS repeat_customers,
       round(avg(COLUMNS('^days_to_'))::DECIMAL(38, 10), 1)::DOUBLE,
       round(avg(nullif(total_orders, 0))::DECIMAL(38, 10), 2)::DOUBLE AS orders_per_customer,
       round(avg(average_order_value::DECIMAL(38, 2))::DECIMAL(38, 10), 2)::DOUBLE AS aov,
       sum(total_revenue::DECIMAL(38, 2))::DOUBLE AS revenue,
       round((repeat_customers / nullif(customers, 0))::DECIMAL(38, 10), 4)::DOUBLE AS repeat_rate
FROM dim_users
GROUP BY acquisition_channel
