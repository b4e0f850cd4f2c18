WITH remaining AS (
    FROM cleaned_reports
    WHERE NOT is_incoming AND landed_at NOT BETWEEN '2026-03-17 12:00:00' AND '2026-03-19 00:00:00'
    QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY landed_at DESC, arrival_no DESC) = 1
)
SELECT
    shipment_id, order_id, warehouse_id, ship_date, delivery_date, status, weight, canonical_name AS carrier_name,
    region, if(remaining.arrival_no = loaded_no, TIMESTAMP '2026-07-01', TIMESTAMP '2026-07-01 12:00:00') AS copied_at
FROM remaining
JOIN (SELECT shipment_id, arrival_no AS loaded_no FROM silver) USING (shipment_id)
LEFT JOIN carriers USING (carrier_id)
LEFT JOIN warehouses USING (warehouse_id)
