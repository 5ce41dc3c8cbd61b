-- uses: session_rollup
SELECT user_id,
       min(session_date) AS first_seen_date, max(session_date) AS last_seen_date,
       first_seen_date - (isodow(first_seen_date) - 1)::INT AS acquisition_week,
       first_seen_date - (day(first_seen_date) - 1)::INT AS acquisition_month,
       any_value(source ORDER BY session_start, session_id) AS acquisition_source,
       any_value(medium ORDER BY session_start, session_id) AS acquisition_medium,
       any_value(campaign ORDER BY session_start, session_id) AS acquisition_campaign,
       any_value(channel_group ORDER BY session_start, session_id) AS acquisition_channel,
       any_value(device_category ORDER BY session_start, session_id) AS first_device,
       any_value(country ORDER BY session_start, session_id) AS country,
       count(*) AS total_sessions, count(DISTINCT session_date) AS active_days,
       sum(events)::BIGINT AS total_events, sum(pageviews)::BIGINT AS total_pageviews,
       sum(view_item_events)::BIGINT AS total_product_views,
       sum(add_to_cart_events)::BIGINT AS total_cart_additions,
       sum(session_duration_sec)::BIGINT AS total_time_on_site_sec,
       last_seen_date - first_seen_date + 1 AS lifespan_days
FROM session_rollup
GROUP BY user_id
