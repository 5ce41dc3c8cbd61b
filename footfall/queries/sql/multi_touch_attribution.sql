-- uses: fct_sessions, fct_orders
WITH touches AS (
    SELECT transaction_id, ifnull(order_value, 0) AS value,
           ifnull(s.channel_group, '(unattributed)') AS channel_group,
           ifnull(s.source_medium, '(unattributed)') AS source_medium,
           row_number() OVER (PARTITION BY transaction_id ORDER BY session_start, s.session_id) AS touch,
           count(*) OVER (PARTITION BY transaction_id) AS touches
    FROM fct_orders o
    LEFT JOIN fct_sessions s ON s.user_id = o.user_id AND session_start <= order_timestamp
)
SELECT level, segment,
       count(*) FILTER (touch = 1) AS first_touch_orders,
       ifnull(fsum(value) FILTER (touch = 1), 0) AS first_touch_revenue,
       count(*) FILTER (touch = touches) AS last_touch_orders,
       ifnull(fsum(value) FILTER (touch = touches), 0) AS last_touch_revenue,
       fsum(1 / touches) AS linear_orders,
       fsum(value / touches) AS linear_revenue,
       count(DISTINCT transaction_id) FILTER (touch < touches) AS assisted_orders
FROM touches UNPIVOT (segment FOR level IN (channel_group, source_medium))
GROUP BY level, segment
