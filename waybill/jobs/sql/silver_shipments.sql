SELECT
    shipment_id, order_id, carrier_name, warehouse_id, ship_date, delivery_date, status, weight,
    TIMESTAMP '2026-07-01 00:00:00' AS copied_at
FROM gold
