-- uses: product_funnel
WITH running AS (
    SELECT *,
           sum(revenue::DECIMAL(38, 2)) OVER (ORDER BY revenue DESC, product_id) AS so_far,
           nullif(sum(revenue::DECIMAL(38, 2)) OVER (), 0) AS total
    FROM product_funnel
)
SELECT * EXCLUDE (so_far, total),
       dense_rank() OVER (ORDER BY revenue DESC) AS revenue_rank,
       dense_rank() OVER in_category AS revenue_rank_in_category,
       round((revenue / total)::DECIMAL(38, 12), 4)::DOUBLE AS revenue_share,
       round((so_far / total)::DECIMAL(38, 12), 4)::DOUBLE AS cumulative_revenue_share
FROM running
WINDOW in_category AS (PARTITION BY product_category ORDER BY revenue DESC)
