-- uses: fct_cohort_retention
SELECT acquisition_channel, week_index,
       sum(active_users)::BIGINT AS active_users, sum(cohort_users)::BIGINT AS cohort_users,
       sum(active_users) / sum(cohort_users) AS retention_rate
FROM fct_cohort_retention
WHERE weeks_observed >= 4 AND week_index BETWEEN 0 AND 6
GROUP BY ALL
