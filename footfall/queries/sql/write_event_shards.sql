SELECT event_date, count(*) AS event_rows,
       sum(ifnull(len(items), 0))::BIGINT AS item_lines,
       sum(ifnull(len(event_params), 0))::BIGINT AS param_entries,
       min(event_timestamp) AS first_timestamp, max(event_timestamp) AS last_timestamp
FROM raw_events
GROUP BY ALL
