-- uses: fct_product_performance
SELECT row_number() OVER (ORDER BY revenue DESC, product_id) AS list_position, *
FROM fct_product_performance
WHERE sessions_viewed >= 200
