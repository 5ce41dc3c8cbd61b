-- uses: stg_events
SELECT event_id, session_id, user_id, event_name, event_timestamp,
       min(COLUMNS(['event_date', 'session_number', 'device_category', 'operating_system',
                    'browser', 'country', 'region', 'source', 'medium', 'campaign',
                    'channel_group'])),
       min(source_medium) AS source_medium,
       max(COLUMNS(['engagement_time_msec', 'purchase_revenue'])),
       min(transaction_id) AS transaction_id
FROM stg_events
WHERE event_id IS NOT NULL
GROUP BY ALL
