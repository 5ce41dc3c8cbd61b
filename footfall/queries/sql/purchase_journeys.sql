-- uses: dedupe_events
WITH viewed AS (
    SELECT user_id, min(event_timestamp) AS viewed_at
    FROM dedupe_events WHERE event_name = 'view_item' GROUP BY user_id
), added AS (
    SELECT *, (SELECT min(event_timestamp) FROM dedupe_events e WHERE e.user_id = j.user_id
               AND event_name = 'add_to_cart' AND event_timestamp >= viewed_at) AS added_at
    FROM viewed j
), checked_out AS (
    SELECT *, (SELECT min(event_timestamp) FROM dedupe_events e WHERE e.user_id = j.user_id
               AND event_name = 'begin_checkout' AND event_timestamp >= added_at) AS checkout_at
    FROM added j
), purchased AS (
    SELECT *, (SELECT min(event_timestamp) FROM dedupe_events e WHERE e.user_id = j.user_id
               AND event_name = 'purchase' AND event_timestamp >= checkout_at) AS purchased_at
    FROM checked_out j
), ended AS (
    SELECT *, coalesce(purchased_at, checkout_at, added_at, viewed_at) AS ended_at FROM purchased
)
SELECT * EXCLUDE (ended_at),
       list_count([viewed_at, added_at, checkout_at, purchased_at])::BIGINT AS steps_completed,
       date_diff('second', viewed_at, ended_at) AS journey_sec,
       (SELECT count(DISTINCT session_id) FROM dedupe_events e WHERE e.user_id = j.user_id
        AND event_timestamp BETWEEN viewed_at AND ended_at) AS journey_sessions
FROM ended j
