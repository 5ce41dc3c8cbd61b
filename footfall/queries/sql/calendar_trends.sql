-- uses: calendar, fct_funnel, fct_orders
WITH facts AS (
    SELECT unnest([channel_group, 'All']) AS channel, session_date AS calendar_date, 1 AS visit
    FROM fct_funnel
    UNION ALL BY NAME
    SELECT unnest([channel_group, 'All']) AS channel, order_date AS calendar_date,
           order_value::DECIMAL(38, 6) AS amount
    FROM fct_orders
),
days AS (
    SELECT channel, calendar_date, sum(visit)::BIGINT AS sessions, sum(amount)::DOUBLE AS revenue
    FROM (SELECT channel FROM facts UNION SELECT 'All') CROSS JOIN calendar
    LEFT JOIN facts USING (channel, calendar_date)
    GROUP BY ALL
)
SELECT *,
       avg(sessions) OVER week AS sessions_7d_avg,
       avg(revenue) OVER week AS revenue_7d_avg,
       lag(revenue, 7) OVER (PARTITION BY channel ORDER BY calendar_date) AS revenue_previous_week,
       ifnull(revenue, 0) / nullif(revenue_previous_week, 0) - 1 AS revenue_wow_growth
FROM days
WINDOW week AS (PARTITION BY channel ORDER BY calendar_date ROWS 6 PRECEDING)
