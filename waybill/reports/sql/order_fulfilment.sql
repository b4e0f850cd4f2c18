SELECT
    order_id,
    count(*) AS n_shipments,
    count(DISTINCT warehouse_id) AS n_warehouses,
    min(ship_date) AS first_ship_date,
    max(delivery_date) AS last_delivery_date,
    sum(weight) AS weight_kg,
    ['Delivered', 'Pending', 'Failed'][max(CASE status WHEN 'Delivered' THEN 1 WHEN 'Pending' THEN 2 ELSE 3 END)]
        AS order_status
FROM gold
WHERE order_id IS NOT NULL
GROUP BY order_id
