-- uses: dim_users, session_rollup, fct_orders
WITH members AS (
    SELECT user_id, acquisition_week, acquisition_channel,
           count(*) OVER (PARTITION BY acquisition_week, acquisition_channel) AS cohort_users
    FROM dim_users
),
active AS (
    SELECT DISTINCT members.*, (session_date - acquisition_week) // 7 AS week_index
    FROM members JOIN session_rollup USING (user_id)
),
cells AS (
    SELECT acquisition_week, acquisition_channel, week_index, cohort_users,
           count(DISTINCT active.user_id) AS active_users,
           count(DISTINCT o.user_id) AS purchasing_users,
           count(transaction_id) AS orders,
           round(sum(ifnull(order_value, 0)::DECIMAL(38, 6)), 2)::DOUBLE AS revenue
    FROM active
    LEFT JOIN fct_orders o
           ON o.user_id = active.user_id
          AND order_date - acquisition_week - 7 * week_index BETWEEN 0 AND 6
    GROUP BY ALL
)
SELECT cells.*,
       round((active_users / cohort_users)::DECIMAL(38, 10), 4)::DOUBLE AS retention_rate,
       round((purchasing_users / cohort_users)::DECIMAL(38, 10), 4)::DOUBLE AS purchase_rate,
       round((revenue / cohort_users)::DECIMAL(38, 10), 2)::DOUBLE AS revenue_per_cohort_user,
       (last_day - acquisition_week) // 7 AS weeks_observed
FROM cells, (SELECT max(session_date) AS last_day FROM session_rollup)
