SELECT
    shipment_id, order_id, carrier_id, warehouse_id, ship_date, delivery_date, status, weight,
    if(landed_at < TIMESTAMP '2026-04-01', TIMESTAMP '2026-04-01', TIMESTAMP '2026-07-01') AS copied_at
FROM shipments
