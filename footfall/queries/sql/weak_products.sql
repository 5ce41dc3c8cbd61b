-- uses: product_funnel
SELECT row_number() OVER (ORDER BY view_to_cart_rate, revenue DESC, product_id) AS list_position,
       product_id, product_name, product_category, avg_price, sessions_viewed, view_to_cart_rate,
       revenue
FROM product_funnel
WHERE sessions_viewed > 800
QUALIFY list_position <= 10
