SELECT event_date, event_timestamp, event_name, user_pseudo_id,
       device.category AS device_category, ecommerce.transaction_id,
       ifnull(len(items), 0) AS item_lines
FROM raw_events
WHERE event_date BETWEEN '20241001' AND '20241031'
