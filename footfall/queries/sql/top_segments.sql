-- uses: funnel_by
SELECT dimension, segment,
       row_number() OVER (PARTITION BY dimension ORDER BY sessions DESC, segment NULLS LAST)
           AS size_rank,
       sessions, view_to_cart_rate, session_conversion_rate, revenue_per_session
FROM funnel_by
WHERE dimension = 'country'
   OR dimension = 'primary_category' AND segment IS NOT NULL
   OR dimension = 'price_band' AND segment <> 'No product view'
QUALIFY dimension <> 'country' OR size_rank <= 8
