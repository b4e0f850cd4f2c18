SELECT
    shipment_id, order_id, warehouse_id, ship_date, delivery_date, status, weight, carrier_name, region,
    TIMESTAMP '2026-07-01 00:00:00' AS copied_at
FROM gold
