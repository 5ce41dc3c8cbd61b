-- uses: order_rollup
SELECT *,
       row_number() OVER history AS order_seq,
       order_seq = 1 AS is_first_order,
       order_date - lag(order_date) OVER history AS days_since_previous_order,
       round((order_value / nullif(item_count, 0))::DECIMAL(38, 10), 2)::DOUBLE AS avg_item_value,
       hour(order_timestamp) AS order_hour,
       dayname(order_date) AS order_day_of_week,
       dense_rank() OVER (ORDER BY order_value DESC NULLS LAST) AS order_value_rank
FROM order_rollup
WINDOW history AS (PARTITION BY user_id ORDER BY order_timestamp, transaction_id)
