WITH screened AS (
    SELECT event_date,
           CASE WHEN event_name = 'purchase' THEN ecommerce.purchase_revenue END AS revenue,
           CASE WHEN user_pseudo_id IS NULL THEN 'no user'
                WHEN list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value IS NULL
                    THEN 'no session id'
                WHEN event_name = 'purchase' AND ifnull(ecommerce.transaction_id, '(not set)') = '(not set)'
                    THEN 'no transaction id'
                WHEN event_name = 'purchase' AND ifnull(revenue, 0) <= 0 THEN 'bad order value'
                WHEN row_number() OVER (PARTITION BY raw_events) > 1 THEN 'copy'
                ELSE 'accepted' END AS verdict
    FROM raw_events
)
SELECT event_date, verdict, count(*) AS event_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY event_date) AS share_of_day,
       ifnull(sum(revenue::DECIMAL(38, 6)), 0)::DOUBLE AS purchase_revenue
FROM screened
GROUP BY event_date, verdict
