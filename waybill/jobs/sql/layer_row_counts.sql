SELECT 'raw' AS layer, 'dim_carriers' AS table_name, count(*) AS n_rows FROM raw_carriers
UNION ALL SELECT 'raw', 'dim_warehouses', count(*) FROM raw_warehouses
UNION ALL SELECT 'raw', 'fact_shipments', count(*) FROM raw_shipments
UNION ALL SELECT 'bronze', 'dim_carriers', count(*) FROM carriers
UNION ALL SELECT 'silver', 'dim_carriers', count(DISTINCT canonical_name) FROM carriers
UNION ALL SELECT unnest(['bronze', 'silver']), 'dim_warehouses', count(*) FROM warehouses
UNION ALL SELECT unnest(['bronze', 'silver']), 'fact_shipments', count(*) FROM shipments
