-- uses: all_segments, headline_kpis
WITH devices AS (SELECT * FROM all_segments WHERE dimension = 'device_category'),
chained AS (
    SELECT segment AS device_category, added_shipping AS reached_shipping,
           (SELECT shipping_to_payment_rate FROM devices WHERE segment = 'desktop')
               - shipping_to_payment_rate AS rate_gap,
           purchased / nullif(added_payment, 0) AS onward
    FROM devices
    WHERE segment <> 'desktop'
),
extras AS (
    SELECT chained.*, reached_shipping * rate_gap AS extra_payments,
           extra_payments * onward AS extra_orders,
           extra_orders * average_order_value AS extra_revenue
    FROM chained, headline_kpis
)
SELECT device_category, reached_shipping, rate_gap,
       round_even(round(COLUMNS('^extra_'), 9), 0)::BIGINT
FROM extras
