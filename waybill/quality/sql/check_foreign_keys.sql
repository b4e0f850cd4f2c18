SELECT column_name, orphan_value, count(*) AS n_shipments, min(shipment_id) AS first_shipment_id
FROM (
    SELECT 'carrier_id' AS column_name, carrier_id AS orphan_value, shipment_id
    FROM shipments ANTI JOIN raw_carriers USING (carrier_id)
    UNION ALL SELECT 'warehouse_id', warehouse_id, shipment_id FROM shipments ANTI JOIN raw_warehouses
        USING (warehouse_id)
)
WHERE orphan_value IS NOT NULL
GROUP BY ALL
