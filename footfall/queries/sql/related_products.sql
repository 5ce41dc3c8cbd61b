-- uses: stg_events
WITH views AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS reach
    FROM (SELECT DISTINCT session_id, product_id FROM stg_events
          WHERE event_name = 'view_item' AND session_id IS NOT NULL AND product_id IS NOT NULL)
)
SELECT a.product_id,
       row_number() OVER (PARTITION BY a.product_id ORDER BY count(*) DESC, b.product_id) AS related_rank,
       b.product_id AS related_product_id,
       count(*) AS sessions_together,
       count(*) / a.reach AS confidence,
       count(*) / a.reach * (SELECT count(DISTINCT session_id) FROM views) / b.reach AS lift
FROM views a JOIN views b ON a.session_id = b.session_id AND a.product_id <> b.product_id
GROUP BY a.product_id, b.product_id, a.reach, b.reach
QUALIFY related_rank <= 3
