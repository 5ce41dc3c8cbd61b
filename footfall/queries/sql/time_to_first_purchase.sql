-- uses: dim_users
SELECT DISTINCT days_to_first_purchase,
       count(*) OVER (PARTITION BY days_to_first_purchase) AS customers,
       cume_dist() OVER (ORDER BY days_to_first_purchase) AS cumulative_share
FROM dim_users
WHERE is_customer
