SELECT shipment_id, defect, arrival_no
FROM defect_flags
UNPIVOT (is_present FOR defect IN (
    bad_ship_date, bad_delivery_date, delivery_before_ship, unknown_status, bad_weight, unknown_carrier,
    unknown_warehouse
))
WHERE is_present
