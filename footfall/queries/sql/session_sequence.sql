-- uses: session_rollup
SELECT session_id, user_id, session_date,
       row_number() OVER visits AS session_seq,
       count(*) OVER (PARTITION BY user_id) AS user_total_sessions,
       session_date - lag(session_date) OVER visits AS days_since_previous_session,
       if(session_seq = 1, 'New', 'Returning') AS user_type
FROM session_rollup
WINDOW visits AS (PARTITION BY user_id ORDER BY session_start, session_id)
