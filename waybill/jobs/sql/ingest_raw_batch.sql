WITH ids (table_name, id, is_offered, is_stored) AS (
    SELECT 'raw_shipments', shipment_id, false, true FROM raw_shipments
    UNION ALL SELECT 'raw_carriers', carrier_id, false, true FROM raw_carriers
    UNION ALL SELECT 'raw_warehouses', warehouse_id, false, true FROM raw_warehouses
    UNION ALL SELECT 'raw_shipments', shipment_id, true, true FROM incoming_shipments
    UNION ALL SELECT 'raw_carriers', carrier_id, true,
        NOT EXISTS (FROM raw_carriers r WHERE r.carrier_id = i.carrier_id)
    FROM incoming_carriers i
    UNION ALL SELECT
        'raw_warehouses', warehouse_id, true, NOT EXISTS (FROM raw_warehouses r WHERE r.warehouse_id = i.warehouse_id)
    FROM incoming_warehouses i
)
SELECT
    table_name,
    count(*) FILTER (NOT is_offered) AS rows_before,
    count(*) FILTER (is_offered) AS rows_offered,
    count(*) FILTER (is_offered AND is_stored) AS rows_appended,
    count(*) FILTER (is_stored) AS rows_after,
    count(DISTINCT id) FILTER (is_stored) AS ids_after
FROM (VALUES ('raw_shipments'), ('raw_carriers'), ('raw_warehouses')) AS t (table_name) LEFT JOIN ids USING (table_name)
GROUP BY table_name
