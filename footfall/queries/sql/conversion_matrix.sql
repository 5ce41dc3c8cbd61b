-- uses: fct_funnel
SELECT channel_group, device_category, count(*) AS sessions,
       if(count(*) > 1000, round(avg(purchased::INT)::DECIMAL(38, 10), 4), NULL)::DOUBLE
           AS conversion_rate
FROM fct_funnel
GROUP BY ALL
