-- uses: dim_users
SELECT lifecycle_segment, count(*) AS users,
       round((count(*) / sum(count(*)) OVER ())::DECIMAL(38, 10), 4)::DOUBLE AS share,
       round(avg(total_sessions)::DECIMAL(38, 10), 2)::DOUBLE AS sessions_per_user,
       sum(total_revenue::DECIMAL(38, 2))::DOUBLE AS revenue
FROM dim_users
GROUP BY lifecycle_segment
