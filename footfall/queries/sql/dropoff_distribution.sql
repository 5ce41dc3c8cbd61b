-- uses: fct_funnel
SELECT device_category, step AS furthest_step,
       count(*) FILTER (f.furthest_step = step) AS sessions,
       round((100 * avg((f.furthest_step = step)::INT))::DECIMAL(38, 10), 2)::DOUBLE AS row_percent
FROM fct_funnel f, (SELECT DISTINCT furthest_step AS step FROM fct_funnel)
GROUP BY device_category, step
