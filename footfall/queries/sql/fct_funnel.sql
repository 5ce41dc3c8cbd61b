-- uses: fct_sessions, session_sequence, funnel_steps, cumulative_funnel
SELECT q.*,
       device_category, operating_system, browser, country, source, medium, campaign,
       channel_group, source_medium, primary_category, day_of_week, is_weekend, session_hour,
       day_part, session_duration_sec, pageviews, products_viewed, avg_viewed_price,
       ifnull(['1. Under $15', '2. $15-30', '3. $30-60', '4. $60-100', '5. $100+'][
                  1 + list_sum([(avg_viewed_price >= edge)::INT FOR edge IN [15, 30, 60, 100]])::INT
              ], 'No product view') AS price_band,
       true AS session_started,
       f.* EXCLUDE (session_id, user_id),
       furthest_step,
       furthest_step || ' ' || ['Session only', 'Product view', 'Add to cart', 'View cart',
                                'Begin checkout', 'Shipping info', 'Payment info', 'Purchase'
                               ][furthest_step + 1] AS furthest_step_name,
       session_revenue
FROM session_sequence q
JOIN fct_sessions USING (session_id)
JOIN funnel_steps f USING (session_id)
JOIN cumulative_funnel USING (session_id)
