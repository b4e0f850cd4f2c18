SELECT
    shipment_id, carrier_name, ship_date, delivery_date,
    transit::INTEGER AS transit_days,
    row_number() OVER (PARTITION BY carrier_name ORDER BY transit DESC, shipment_id)::INTEGER AS sort_no
FROM gold
WHERE status = 'Delivered' AND transit IS NOT NULL
QUALIFY sort_no <= 10
