-- uses: fct_cohort_retention, dim_users
WITH shown AS (SELECT DISTINCT week_index FROM fct_cohort_retention ORDER BY week_index LIMIT 9),
weeks AS (SELECT acquisition_week, count(*) AS acquired FROM dim_users GROUP BY ALL)
SELECT acquisition_week::VARCHAR AS acquisition_week, week_index,
       sum(active_users) / sum(cohort_users) AS retention,
       sum(active_users) / max(acquired) AS full_cohort_retention
FROM fct_cohort_retention JOIN shown USING (week_index) JOIN weeks USING (acquisition_week)
GROUP BY ALL
