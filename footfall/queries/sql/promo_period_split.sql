-- uses: fct_daily_kpis
SELECT event_date BETWEEN DATE '2024-11-25' AND DATE '2024-12-02' AS is_promo_week,
       count(*) AS days,
       round(avg(COLUMNS(['sessions', 'revenue', 'session_conversion_rate', 'average_order_value'])
                 ::DECIMAL(38, 6))::DECIMAL(38, 8), 3)::DOUBLE
FROM fct_daily_kpis
GROUP BY ALL
