SELECT
    shipment_id,
    row_number() OVER arrival::INTEGER AS version_no,
    order_id, carrier_id, warehouse_id, ship_date, delivery_date, status, weight,
    landed_at AS valid_from,
    lead(landed_at) OVER arrival AS valid_to
FROM report_kinds
WHERE kind <> 'resent'
WINDOW arrival AS (PARTITION BY shipment_id ORDER BY landed_at, arrival_no)
