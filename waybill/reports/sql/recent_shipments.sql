SELECT
    shipment_id, order_id, carrier_name, region, ship_date, delivery_date, status, weight,
    row_number() OVER (ORDER BY landed_at DESC, shipment_id)::INTEGER AS sort_no
FROM gold
WHERE ship_date IS NOT NULL
QUALIFY sort_no <= 100
