SELECT table_name, key_value, if(key_value IS NULL, 'null_key', 'duplicate_key') AS violation, count(*) AS n_rows
FROM (
    SELECT 'raw_shipments' AS table_name, shipment_id AS key_value FROM raw_shipments
    UNION ALL SELECT 'raw_carriers', carrier_id FROM raw_carriers
    UNION ALL SELECT 'raw_warehouses', warehouse_id FROM raw_warehouses
)
GROUP BY table_name, key_value
HAVING key_value IS NULL OR count(*) > 1
