-- uses: fct_cohort_retention
SELECT filter_id, acquisition_week, week_index,
       sum(COLUMNS(['cohort_users', 'active_users']))::BIGINT,
       sum(active_users) / sum(cohort_users) AS retention_rate,
       sum(revenue::DECIMAL(38, 2)) / sum(cohort_users) AS revenue_per_user,
       max(weeks_observed) AS weeks_observed,
       if(week_index <= max(weeks_observed), sum(active_users) / sum(cohort_users), NULL)
           AS retention_shown
FROM report_filters, fct_cohort_retention
WHERE ifnull(len(channel_groups), 0) = 0 OR list_contains(channel_groups, acquisition_channel)
GROUP BY filter_id, acquisition_week, week_index
