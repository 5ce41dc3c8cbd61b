-- uses: fct_funnel, fct_orders
WITH facts AS (
    SELECT session_date AS day, device_category, channel_group, country FROM fct_funnel
    UNION ALL BY NAME
    SELECT order_date AS day, device_category, channel_group, country, order_seq, item_count,
           order_value::DECIMAL(38, 6) AS amount, ifnull('user ' || user_id, 'nobody') AS buyer
    FROM fct_orders
),
months AS (
    SELECT filter_id, date_trunc('month', day)::DATE AS month_start,
           count(*) - count(buyer) AS sessions, count(buyer) AS orders,
           ifnull(sum(amount), 0)::DOUBLE AS revenue,
           ifnull(sum(item_count), 0)::BIGINT AS items_sold,
           count(DISTINCT buyer) AS customers,
           count(*) FILTER (order_seq > 1) AS repeat_orders,
           ifnull(sum(amount) FILTER (order_seq > 1), 0)::DOUBLE AS repeat_revenue,
           count(DISTINCT buyer) FILTER (order_seq > 1) AS repeat_customers
    FROM report_filters, facts
    WHERE (date_from IS NULL OR day >= date_from) AND (date_to IS NULL OR day <= date_to)
      AND (ifnull(len(device_categories), 0) = 0
           OR list_contains(device_categories, device_category))
      AND (ifnull(len(channel_groups), 0) = 0 OR list_contains(channel_groups, channel_group))
      AND (ifnull(len(countries), 0) = 0 OR list_contains(countries, country))
    GROUP BY ALL
)
SELECT *,
       revenue / nullif(orders, 0) AS average_order_value,
       revenue / nullif(sessions, 0) AS revenue_per_session,
       items_sold / nullif(orders, 0) AS items_per_order,
       repeat_revenue / nullif(revenue, 0) AS repeat_revenue_share,
       repeat_customers / nullif(customers, 0) AS repeat_purchase_rate
FROM months
