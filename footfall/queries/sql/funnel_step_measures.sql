-- uses: selected_sessions
WITH counted AS (
    SELECT filter_id, device_category,
           [count(*), countif(viewed_product), countif(added_to_cart), countif(began_checkout),
            countif(added_shipping), countif(added_payment), countif(purchased)]::BIGINT[] AS n
    FROM selected_sessions
    GROUP BY ALL
)
SELECT filter_id, device_category, step_order,
       step_order || ' ' || ['Session', 'Product view', 'Add to cart', 'Begin checkout',
                             'Shipping info', 'Payment info', 'Purchase'][step_order] AS step,
       n[step_order] AS step_value,
       step_value / nullif(n[step_order - 1], 0) AS step_conversion,
       step_value / n[1] AS cumulative_conversion
FROM counted, range(1, 8) steps(step_order)
