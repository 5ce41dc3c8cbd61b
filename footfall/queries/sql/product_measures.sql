-- uses: product_funnel
WITH merged AS (
    SELECT filter_id, product_name, sum(revenue::DECIMAL(38, 2)) AS earned,
           sum(sessions_viewed) AS views, sum(sessions_added) AS carts
    FROM report_filters, product_funnel
    WHERE ifnull(len(product_categories), 0) = 0
       OR list_contains(product_categories, product_category)
    GROUP BY ALL
)
SELECT filter_id, product_name, earned::DOUBLE AS revenue, views::BIGINT AS sessions_viewed,
       carts / nullif(views, 0) AS view_to_cart_rate,
       earned / nullif(views, 0) AS revenue_per_view_session,
       rank() OVER best_first AS revenue_rank,
       sum(earned) OVER best_first / nullif(sum(earned) OVER (PARTITION BY filter_id), 0)
           AS cumulative_revenue_share
FROM merged
WINDOW best_first AS (PARTITION BY filter_id ORDER BY earned DESC)
