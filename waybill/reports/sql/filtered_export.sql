SELECT shipment_id, order_id, carrier_name, region, ship_date, delivery_date, status, weight
FROM gold
WHERE status = 'Failed' AND ship_date BETWEEN '2026-02-01' AND '2026-04-30' AND delivery_date IS NOT NULL
