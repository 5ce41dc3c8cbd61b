-- uses: dim_users
SELECT format('{} / {}', acquisition_source, acquisition_medium) AS source_medium,
       acquisition_campaign, count(*) AS users,
       round(avg(total_sessions)::DECIMAL(38, 10), 2)::DOUBLE AS sessions_per_user,
       round(avg(is_customer::INT)::DECIMAL(38, 10), 4)::DOUBLE AS user_conversion_rate,
       round(avg(total_revenue::DECIMAL(38, 2))::DECIMAL(38, 10), 2)::DOUBLE AS revenue_per_user
FROM dim_users
GROUP BY ALL
HAVING users > 500
