-- uses: stg_events
WITH firsts AS (
    SELECT session_id, user_id, event_name, floor(epoch(min(event_timestamp)))::BIGINT AS second
    FROM stg_events
    WHERE session_id IS NOT NULL
    GROUP BY ALL
),
timelines AS (
    SELECT session_id, user_id, map_from_entries(list((event_name, second))) AS seen
    FROM firsts
    GROUP BY ALL
)
SELECT session_id, user_id,
       map_contains(seen, 'view_item') AS viewed_product,
       map_contains(seen, 'add_to_cart') AS added_to_cart,
       map_contains(seen, 'view_cart') AS viewed_cart,
       map_contains(seen, 'begin_checkout') AS began_checkout,
       map_contains(seen, 'add_shipping_info') AS added_shipping,
       map_contains(seen, 'add_payment_info') AS added_payment,
       map_contains(seen, 'purchase') AS purchased,
       seen['add_to_cart'] - seen['view_item'] AS sec_view_to_cart,
       seen['begin_checkout'] - seen['add_to_cart'] AS sec_cart_to_checkout,
       seen['add_payment_info'] - seen['add_shipping_info'] AS sec_shipping_to_payment,
       seen['purchase'] - seen['begin_checkout'] AS sec_checkout_to_purchase
FROM timelines
