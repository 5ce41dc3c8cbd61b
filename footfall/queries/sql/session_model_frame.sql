-- uses: fct_funnel
SELECT session_id, purchased::BIGINT AS purchased, added_to_cart::BIGINT AS added_to_cart,
       device_category, channel_group, user_type, country, day_part,
       ifnull(primary_category, 'None') AS primary_category,
       products_viewed, pageviews, session_duration_sec, price AS avg_viewed_price,
       ln(1 + session_duration_sec) AS log_duration,
       ln(if(price > -1, 1 + price, NULL)) AS log_price
FROM (SELECT *, ifnull(avg_viewed_price, 0) AS price FROM fct_funnel WHERE viewed_product)
