SELECT
    c.warehouse_id, c.ship_date,
    count(*) FILTER (g.ship_date = c.ship_date) AS n_shipments,
    coalesce(sum(weight) FILTER (g.ship_date = c.ship_date), 0) AS weight_kg,
    count(g.shipment_id) AS shipments_7d
FROM (SELECT warehouse_id, DATE '2026-01-01' + unnest(range(181))::INTEGER AS ship_date FROM warehouses) c
LEFT JOIN gold g ON g.warehouse_id = c.warehouse_id AND g.ship_date BETWEEN c.ship_date - 6 AND c.ship_date
GROUP BY c.warehouse_id, c.ship_date
