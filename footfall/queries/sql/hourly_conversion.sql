-- uses: fct_funnel
SELECT session_hour, count(*) AS sessions, countif(purchased)::BIGINT AS purchases,
       round(avg(purchased::INT)::DECIMAL(38, 10), 4)::DOUBLE AS conversion_rate
FROM fct_funnel
GROUP BY ALL
