-- uses: fct_funnel
WITH means AS (
    SELECT count(*) AS cart_sessions,
           count(*) FILTER (NOT began_checkout) AS abandoned_before_checkout,
           1 - avg(began_checkout::INT) AS cart_abandonment_rate,
           avg(if(began_checkout, NULL, products_viewed)) AS products_viewed_abandoners,
           avg(if(began_checkout, products_viewed, NULL)) AS products_viewed_continuers,
           avg(if(began_checkout, NULL, session_duration_sec)) AS seconds_abandoners,
           avg(if(began_checkout, session_duration_sec, NULL)) AS seconds_continuers
    FROM fct_funnel
    WHERE added_to_cart
)
SELECT cart_sessions, abandoned_before_checkout,
       round(COLUMNS('_rate$')::DECIMAL(38, 10), 4)::DOUBLE,
       round(COLUMNS('^products_')::DECIMAL(38, 10), 2)::DOUBLE,
       round(COLUMNS('^seconds_')::DECIMAL(38, 8), 0)::DOUBLE
FROM means
