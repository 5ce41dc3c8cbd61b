-- uses: fct_cohort_retention
WITH cells AS (
    SELECT ifnull(acquisition_channel, 'All') AS channel, acquisition_week,
           'week_' || week_index AS heading,
           sum(active_users) / sum(cohort_users) AS retention_rate,
           sum(purchasing_users) / sum(cohort_users) AS purchase_rate,
           sum(revenue::DECIMAL(38, 2)) / sum(cohort_users) AS revenue_per_cohort_user
    FROM fct_cohort_retention
    GROUP BY acquisition_week, week_index, ROLLUP (acquisition_channel)
),
long AS (
    SELECT metric, channel, acquisition_week, heading, figure FROM cells
    UNPIVOT (figure FOR metric IN (retention_rate, purchase_rate, revenue_per_cohort_user))
)
SELECT * FROM long
PIVOT (first(figure) FOR heading IN (
    'week_0', 'week_1', 'week_2', 'week_3', 'week_4', 'week_5', 'week_6', 'week_7', 'week_8',
    'week_9', 'week_10', 'week_11', 'week_12', 'week_13'))
