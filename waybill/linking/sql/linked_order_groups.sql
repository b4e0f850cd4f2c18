WITH RECURSIVE bookings AS (
    SELECT DISTINCT order_id, min(order_id) OVER (PARTITION BY shipment_id) AS anchor
    FROM raw_shipments WHERE shipment_id <> '' AND order_id <> ''
),
links (order_id, neighbour) AS (
    FROM bookings UNION SELECT anchor, order_id FROM bookings
),
reach (order_id, origin) AS (
    SELECT DISTINCT order_id, order_id FROM bookings
    UNION SELECT neighbour, origin FROM reach JOIN links USING (order_id) WHERE origin < neighbour
)
SELECT order_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS n_orders
FROM reach
GROUP BY order_id
