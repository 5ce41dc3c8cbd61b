-- uses: channel_grouping
WITH lines AS (
    SELECT *,
           [entry.key FOR entry IN event_params] AS param_keys,
           [entry.value FOR entry IN event_params] AS param_values,
           unnest(if(len(items) > 0, items, [NULL])) AS line
    FROM raw_events
),
looked_up AS (
    SELECT *,
           param_values[list_position(param_keys, 'ga_session_id')].int_value AS ga_session_id,
           strptime(event_date, '%Y%m%d')::DATE AS shard_day,
           make_timestamp(event_timestamp) AS happened_at
    FROM lines
)
SELECT md5(format('{}|{}|{}|{}', user_pseudo_id, e.event_timestamp, event_name,
                  ifnull(ga_session_id, 0))) AS event_id,
       format('{}.{}', user_pseudo_id, ifnull(ga_session_id, 0)) AS session_id,
       shard_day AS event_date, happened_at AS event_timestamp, event_name,
       user_pseudo_id AS user_id, ga_session_id,
       param_values[list_position(param_keys, 'ga_session_number')].int_value AS session_number,
       param_values[list_position(param_keys, 'engagement_time_msec')].int_value
           AS engagement_time_msec,
       param_values[list_position(param_keys, 'page_location')].string_value AS page_location,
       param_values[list_position(param_keys, 'page_title')].string_value AS page_title,
       device.category AS device_category, device.operating_system, device.web_info.browser,
       geo.country, geo.region, geo.city,
       c.* EXCLUDE (event_rows),
       line.item_id AS product_id, line.item_name AS product_name,
       line.item_category AS product_category, line.price, line.quantity,
       (line.price::DECIMAL(18, 6) * ifnull(line.quantity, 0))::DOUBLE AS item_revenue,
       ecommerce.transaction_id, ecommerce.purchase_revenue, ecommerce.total_item_quantity,
       hour(happened_at) AS event_hour, dayname(shard_day) AS day_of_week
FROM looked_up e
JOIN channel_grouping c
  ON c.source = ifnull(traffic_source.source, '(direct)')
 AND c.medium = ifnull(traffic_source.medium, '(none)')
 AND c.campaign = ifnull(traffic_source.name, '(not set)')
