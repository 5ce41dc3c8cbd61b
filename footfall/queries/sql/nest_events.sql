WITH baskets AS (
    SELECT hit_id,
           list(struct_pack(item_id, item_name, item_category, price, quantity) ORDER BY line_no)
               AS lines,
           sum(price::DECIMAL(18, 6) * quantity) AS amount, sum(quantity) AS units
    FROM (SELECT DISTINCT * FROM tracker_hit_lines) LEFT JOIN product_catalog USING (item_id)
    GROUP BY ALL
)
SELECT hit_id, strftime(make_timestamp(event_timestamp), '%Y%m%d') AS event_date,
       event_timestamp, event_name,
       [{key: p[1], value: {string_value: p[2], int_value: p[3], double_value: NULL::DOUBLE}}
        FOR p IN [('ga_session_id', NULL, ga_session_id),
                  ('ga_session_number', NULL, ga_session_number),
                  ('engagement_time_msec', NULL, engagement_time_msec),
                  ('page_location', page_location, NULL),
                  ('page_title', page_title, NULL)]] AS event_params,
       user_pseudo_id, epoch_us(first_touch_date::TIMESTAMP) AS user_first_touch_timestamp,
       struct_pack(category := device_category, operating_system := operating_system,
                   web_info := struct_pack(browser)) AS device,
       struct_pack(country, region, city) AS geo,
       struct_pack(name := campaign, medium := medium, source := source) AS traffic_source,
       ifnull(lines, []) AS items,
       {purchase_revenue: if(event_name = 'purchase', round(ifnull(amount, 0), 2), NULL)::DOUBLE,
        transaction_id: if(event_name = 'purchase', transaction_id, NULL),
        total_item_quantity: if(event_name = 'purchase', ifnull(units, 0), NULL)::BIGINT}
           AS ecommerce
FROM (SELECT DISTINCT * FROM tracker_hits)
LEFT JOIN baskets USING (hit_id)
LEFT JOIN visitor_profiles USING (visitor_key)
