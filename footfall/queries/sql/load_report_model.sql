-- uses: calendar, fct_daily_kpis, funnel_daily_segments, fct_orders
SELECT calendar_date, k.sessions AS kpi_sessions, k.revenue AS kpi_revenue,
       (SELECT sum(s.sessions)::BIGINT FROM funnel_daily_segments s
        WHERE session_date = calendar_date) AS segment_sessions,
       (SELECT sum(s.revenue::DECIMAL(38, 2))::DOUBLE FROM funnel_daily_segments s
        WHERE session_date = calendar_date) AS segment_revenue,
       (SELECT nullif(count(*), 0) FROM fct_orders WHERE order_date = calendar_date) AS orders,
       (SELECT sum(order_value::DECIMAL(38, 6))::DOUBLE FROM fct_orders
        WHERE order_date = calendar_date) AS order_revenue
FROM calendar LEFT JOIN fct_daily_kpis k ON k.event_date = calendar_date
