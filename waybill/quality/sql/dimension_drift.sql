WITH compared (dimension, member_id, stored_no, offered_no, stored_value, offered_value) AS (
    SELECT 'carrier', carrier_id, s.arrival_no, o.line_no, s.carrier_name, o.carrier_name
    FROM carriers s FULL JOIN offered_carriers o USING (carrier_id)
    UNION ALL SELECT 'warehouse', warehouse_id, s.arrival_no, o.line_no, s.region, o.region
    FROM warehouses s FULL JOIN offered_warehouses o USING (warehouse_id)
)
SELECT
    dimension, member_id,
    CASE WHEN stored_no IS NULL THEN 'new' WHEN offered_no IS NULL THEN 'missing' ELSE 'changed' END AS drift,
    stored_value, offered_value,
    if(
        dimension = 'carrier',
        (SELECT count(*) FROM shipments WHERE carrier_id = member_id),
        (SELECT count(*) FROM shipments WHERE warehouse_id = member_id)
    ) AS n_shipments
FROM compared
WHERE stored_no IS NULL OR offered_no IS NULL OR stored_value IS DISTINCT FROM offered_value
