-- uses: stg_events
WITH events AS (
    SELECT DISTINCT event_id, user_id, event_timestamp, epoch_us(event_timestamp) AS micros,
           coalesce(ga_session_id, 0) AS visit
    FROM stg_events WHERE user_id IS NOT NULL
), loose AS (
    SELECT l.* EXCLUDE (visit), a.visit AS anchor
    FROM events l LEFT JOIN events a
      ON a.user_id = l.user_id AND a.visit <> 0 AND abs(a.micros - l.micros) <= 1800000000
    WHERE l.visit = 0
    QUALIFY row_number() OVER (
        PARTITION BY l.event_id ORDER BY abs(a.micros - l.micros), a.micros, a.visit) = 1
), remaining AS (
    SELECT *, micros - lag(micros) OVER (PARTITION BY user_id ORDER BY micros) AS pause
    FROM loose WHERE anchor IS NULL
)
SELECT event_id, user_id, event_timestamp, 'attached' AS method, anchor AS ga_session_id
FROM loose WHERE anchor IS NOT NULL
UNION ALL
SELECT event_id, user_id, event_timestamp, 'inferred',
       max(micros) FILTER (pause IS NULL OR pause > 1800000000)
           OVER (PARTITION BY user_id ORDER BY micros)
FROM remaining
