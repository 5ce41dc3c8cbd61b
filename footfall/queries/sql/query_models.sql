-- uses: fct_funnel, dim_users
SELECT acquisition_channel, lifecycle_segment, count(*) AS sessions,
       count(DISTINCT user_id) AS users, countif(purchased)::BIGINT AS purchases,
       sum(session_revenue::DECIMAL(38, 2))::DOUBLE AS revenue
FROM fct_funnel f JOIN dim_users USING (user_id)
WHERE f.country = 'Côte d''Ombrelle' AND session_date >= DATE '2024-10-01'
GROUP BY ALL
