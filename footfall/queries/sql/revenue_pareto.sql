-- uses: fct_product_performance
SELECT product_id, row_number() OVER (ORDER BY revenue DESC, product_id) AS list_position,
       revenue_rank, cumulative_revenue_share,
       1 + count(*) FILTER (cumulative_revenue_share < 0.8) OVER () AS products_for_80,
       list_position <= products_for_80 AS in_head
FROM fct_product_performance
