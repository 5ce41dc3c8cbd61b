-- uses: stg_events
WITH lines AS (
    FROM stg_events WHERE user_id IS NOT NULL AND product_id IS NOT NULL
), additions AS (
    SELECT session_id, product_id, user_id, event_timestamp AS added_at, item_revenue AS cart_value
    FROM lines
    WHERE event_name = 'add_to_cart'
    QUALIFY row_number() OVER (
        PARTITION BY session_id, product_id ORDER BY added_at DESC, cart_value DESC NULLS LAST) = 1
), closed AS (
    SELECT a.*,
           CASE WHEN c.event_name IS NULL THEN 'left'
                WHEN c.event_name = 'remove_from_cart' THEN 'removed'
                WHEN c.session_id = a.session_id THEN 'bought'
                ELSE 'recovered' END AS outcome,
           c.event_timestamp AS closed_at
    FROM additions a
    LEFT JOIN (FROM lines WHERE event_name IN ('purchase', 'remove_from_cart')) c
        ON c.user_id = a.user_id AND c.product_id = a.product_id AND c.event_timestamp >= a.added_at
    QUALIFY row_number() OVER (
        PARTITION BY a.session_id, a.product_id
        ORDER BY closed_at, c.event_name <> 'purchase', c.session_id <> a.session_id) = 1
)
SELECT *,
       outcome = 'left' AND row_number() OVER (
           PARTITION BY user_id, product_id, outcome ORDER BY added_at DESC, session_id) = 1 AS remind
FROM closed
