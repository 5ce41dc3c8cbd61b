-- uses: stg_events
SELECT transaction_id,
       min(COLUMNS(['session_id', 'user_id'])),
       min(event_timestamp) AS order_timestamp, min(event_date) AS order_date,
       min(COLUMNS(['device_category', 'country', 'source', 'medium', 'campaign',
                    'channel_group'])),
       max(purchase_revenue) AS order_value,
       round(sum(item_revenue::DECIMAL(38, 6)), 2)::DOUBLE AS item_revenue_sum,
       sum(quantity)::BIGINT AS item_count,
       list_unique(list(product_id))::BIGINT AS distinct_products,
       list_unique(list(product_category))::BIGINT AS distinct_categories,
       list_sort(list_distinct(list(product_category))) AS categories
FROM stg_events
WHERE event_name = 'purchase' AND transaction_id IS NOT NULL
GROUP BY ALL
