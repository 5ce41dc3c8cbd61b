-- uses: dedupe_events
SELECT session_id, user_id,
       min(event_date) AS session_date,
       min(event_timestamp) AS session_start, max(event_timestamp) AS session_end,
       (floor(epoch(session_end)) - floor(epoch(session_start)))::BIGINT AS session_duration_sec,
       max(session_number) AS session_number,
       any_value(COLUMNS(['device_category', 'operating_system', 'browser', 'country', 'region',
                          'source', 'medium', 'campaign', 'channel_group', 'source_medium'])
                 ORDER BY event_timestamp, event_id),
       count(*) AS events,
       countif(event_name = 'page_view')::BIGINT AS pageviews,
       countif(event_name = 'view_item')::BIGINT AS view_item_events,
       countif(event_name = 'add_to_cart')::BIGINT AS add_to_cart_events,
       countif(event_name = 'remove_from_cart')::BIGINT AS remove_from_cart_events,
       countif(event_name = 'purchase')::BIGINT AS transactions,
       round(sum(if(event_name = 'purchase', ifnull(purchase_revenue, 0), 0)::DECIMAL(38, 6)), 2)
           ::DOUBLE AS session_revenue,
       sum(ifnull(engagement_time_msec, 0)) / 1000 AS engagement_time_sec
FROM dedupe_events
GROUP BY session_id, user_id
