-- uses: session_rollup, session_products
SELECT session_id, user_id, session_date, session_start, session_end, session_duration_sec,
       session_number, session_number = 1 AS is_first_session,
       r.* EXCLUDE (session_id, user_id, session_date, session_start, session_end,
                    session_duration_sec, session_number),
       p.* EXCLUDE (session_id),
       dayname(session_date) AS day_of_week,
       isodow(session_date) > 5 AS is_weekend,
       hour(session_start) AS session_hour,
       CASE WHEN session_hour < 6 OR session_hour = 23 THEN 'Night'
            WHEN session_hour < 12 THEN 'Morning'
            WHEN session_hour < 18 THEN 'Afternoon'
            ELSE 'Evening' END AS day_part
FROM session_rollup r JOIN session_products p USING (session_id)
