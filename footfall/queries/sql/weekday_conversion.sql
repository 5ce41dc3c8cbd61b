-- uses: fct_funnel
SELECT day_of_week, count(*) AS sessions,
       round(avg(purchased::INT)::DECIMAL(38, 10), 4)::DOUBLE AS conversion_rate,
       round(avg(session_revenue::DECIMAL(38, 2))::DECIMAL(38, 10), 2)::DOUBLE
           AS revenue_per_session
FROM fct_funnel
GROUP BY ALL
