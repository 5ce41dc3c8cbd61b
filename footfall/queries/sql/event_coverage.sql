-- uses: stg_events
SELECT min(event_date) AS first_day, max(event_date) AS last_day,
       count(DISTINCT event_date) AS days, count(DISTINCT event_id) AS events,
       count(DISTINCT user_id) AS users, count(DISTINCT session_id) AS sessions
FROM stg_events
