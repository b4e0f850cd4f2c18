SELECT warehouse_id, region FROM warehouses
UNION ALL SELECT warehouse_id, region FROM offered_warehouses ANTI JOIN warehouses USING (warehouse_id)
