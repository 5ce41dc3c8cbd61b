-- uses: stg_events
WITH category_views AS (
    SELECT session_id, product_category, count(*) AS views
    FROM stg_events
    WHERE event_name = 'view_item' AND product_category IS NOT NULL
    GROUP BY ALL
),
leaders AS (
    SELECT session_id, first(product_category ORDER BY views DESC, product_category) AS leader
    FROM category_views
    GROUP BY ALL
)
SELECT session_id,
       count(DISTINCT product_id) AS products_viewed,
       count(DISTINCT if(event_name = 'add_to_cart', product_id, NULL)) AS products_added,
       round(avg(if(event_name = 'view_item' AND product_id IS NOT NULL, price, NULL)
                 ::DECIMAL(38, 6))::DECIMAL(38, 10), 2)::DOUBLE AS avg_viewed_price,
       count(DISTINCT if(product_id IS NOT NULL, product_category, NULL)) AS categories_seen,
       leader AS primary_category
FROM stg_events LEFT JOIN leaders USING (session_id)
WHERE session_id IS NOT NULL
GROUP BY ALL
