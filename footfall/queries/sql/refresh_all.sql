-- uses: build_warehouse, export_marts
SELECT 'land' AS stage, 'raw_events' AS output_name, count(*) AS row_count FROM raw_events
UNION ALL SELECT 'build', table_name, row_count FROM build_warehouse
UNION ALL SELECT 'marts', mart_name, row_count FROM export_marts
