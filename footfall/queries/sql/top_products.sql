-- uses: product_funnel
SELECT row_number() OVER (ORDER BY revenue DESC, product_id) AS list_position,
       product_id, product_name, product_category, avg_price, sessions_viewed, view_to_cart_rate,
       view_to_order_rate, units_sold, revenue
FROM product_funnel
WHERE sessions_viewed >= 300
QUALIFY list_position <= 15
