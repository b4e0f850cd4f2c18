SELECT
    shipment_id,
    if(o.status IS NULL, 'insert', 'update') AS change_type,
    CASE WHEN o.status IS NOT NULL THEN concat_ws(
        ',',
        if(o.order_id IS DISTINCT FROM n.order_id, 'order_id', NULL),
        if(o.warehouse_id IS DISTINCT FROM n.warehouse_id, 'warehouse_id', NULL),
        if(o.ship_date IS DISTINCT FROM n.ship_date, 'ship_date', NULL),
        if(o.delivery_date IS DISTINCT FROM n.delivery_date, 'delivery_date', NULL),
        if(o.status IS DISTINCT FROM n.status, 'status', NULL),
        if(o.weight IS DISTINCT FROM n.weight, 'weight', NULL),
        if(o.carrier_name IS DISTINCT FROM n.carrier_name, 'carrier_name', NULL),
        if(o.region IS DISTINCT FROM n.region, 'region', NULL)
    ) END AS changed_columns,
    o.status AS old_status,
    n.status AS new_status
FROM next_gold n LEFT JOIN gold o USING (shipment_id)
WHERE changed_columns IS DISTINCT FROM ''
