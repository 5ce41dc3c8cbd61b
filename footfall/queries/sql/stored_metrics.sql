-- uses: headline_kpis, all_segments, acquisition_quality, fct_product_performance
WITH headline AS (
    SELECT 'All' AS row_key, COLUMNS(*)::DOUBLE FROM headline_kpis
), devices AS (
    SELECT segment AS row_key, COLUMNS(* EXCLUDE (dimension, segment))::DOUBLE
    FROM all_segments WHERE dimension = 'device_category'
), sources AS (
    SELECT segment AS row_key, COLUMNS(* EXCLUDE (level, segment))::DOUBLE
    FROM acquisition_quality WHERE level = 'source_medium'
), products AS (
    SELECT product_id AS row_key,
           row_number() OVER (ORDER BY revenue DESC, product_id)::DOUBLE AS list_position,
           COLUMNS(* EXCLUDE (product_id, product_name, product_category))::DOUBLE
    FROM fct_product_performance WHERE sessions_viewed >= 300
)
SELECT 'headline_kpis' AS metric, *
FROM headline UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (row_key))))
UNION ALL SELECT 'funnel_by', *
FROM devices UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (row_key))))
UNION ALL SELECT 'acquisition_quality', *
FROM sources UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (row_key))))
UNION ALL SELECT 'product_performance', *
FROM products UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (row_key))))
