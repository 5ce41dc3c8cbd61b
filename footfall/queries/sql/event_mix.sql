-- uses: stg_events, event_coverage
WITH mix AS (
    SELECT event_name, count(DISTINCT event_id) AS events, count(DISTINCT session_id) AS sessions
    FROM stg_events
    GROUP BY ALL
)
SELECT mix.*,
       round((mix.sessions / nullif(whole.sessions, 0))::DECIMAL(38, 10), 4)::DOUBLE
           AS session_coverage
FROM mix, event_coverage whole
