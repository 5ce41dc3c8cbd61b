-- uses: all_segments
WITH counts AS (
    SELECT dimension, segment, metric, successes, trials
    FROM all_segments, LATERAL (VALUES
        ('product_view_rate', viewed_product, sessions),
        ('view_to_cart_rate', added_to_cart, viewed_product),
        ('cart_to_checkout_rate', began_checkout, added_to_cart),
        ('shipping_to_payment_rate', added_payment, added_shipping),
        ('checkout_to_purchase_rate', purchased, began_checkout),
        ('session_conversion_rate', purchased, sessions)
    ) metrics(metric, successes, trials)
    WHERE dimension IN ('device_category', 'channel_group', 'country', 'user_type', 'price_band',
                        'day_part')
),
parts AS (
    SELECT *, 1.959963984540054::DOUBLE AS z, nullif(trials, 0) AS n, successes / n AS rate,
           if(rate <= 1, rate, NULL) AS p,
           z * sqrt(p * (1 - p) / n + z * z / (4 * n * n)) AS spread
    FROM counts
)
SELECT dimension, segment, metric, successes, trials, rate,
       if(p = 0, 0, (p + z * z / (2 * n) - spread) / (1 + z * z / n)) AS ci_low,
       if(p = 1, 1, (p + z * z / (2 * n) + spread) / (1 + z * z / n)) AS ci_high
FROM parts
