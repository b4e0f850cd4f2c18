SELECT 'region' AS filter_name, row_number() OVER (ORDER BY region NULLS LAST)::INTEGER AS sort_no,
    region AS option_value
FROM (SELECT DISTINCT region FROM gold)
UNION ALL SELECT 'status', row_number() OVER (ORDER BY status)::INTEGER, status FROM (SELECT DISTINCT status FROM gold)
UNION ALL SELECT 'ship_date', 1, coalesce(min(ship_date), DATE '2026-06-24')::VARCHAR FROM gold
UNION ALL SELECT 'ship_date', 2, coalesce(max(ship_date), DATE '2026-07-01')::VARCHAR FROM gold
