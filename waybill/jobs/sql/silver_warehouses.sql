SELECT
    warehouse_id,
    coalesce(w.region, o.region) AS region,
    if(w.arrival_no IS NULL, TIMESTAMP '2026-07-01 12:00:00', TIMESTAMP '2026-07-01 00:00:00') AS copied_at
FROM warehouses w FULL JOIN offered_warehouses o USING (warehouse_id)
