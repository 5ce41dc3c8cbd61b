-- uses: fct_cohort_retention
WITH weeks AS (
    SELECT acquisition_week, acquisition_channel, cohort_users, weeks_observed,
           unnest(range(weeks_observed + 1)) AS week_index
    FROM (SELECT * EXCLUDE (week_index) FROM fct_cohort_retention WHERE week_index = 0)
)
SELECT acquisition_week, acquisition_channel, week_index, weeks.cohort_users,
       coalesce(COLUMNS(['active_users', 'purchasing_users', 'orders', 'revenue', 'retention_rate',
                         'purchase_rate', 'revenue_per_cohort_user']), 0),
       weeks.weeks_observed
FROM weeks LEFT JOIN fct_cohort_retention USING (acquisition_week, acquisition_channel, week_index)
