SELECT
    warehouse_id,
    count(*) AS n_shipments,
    count(*) FILTER (bad_ship_date) AS bad_ship_date,
    count(*) FILTER (bad_delivery_date) AS bad_delivery_date,
    count(*) FILTER (delivery_before_ship) AS delivery_before_ship,
    count(*) FILTER (unknown_status) AS unknown_status,
    count(*) FILTER (bad_weight) AS bad_weight,
    count(*) FILTER (unknown_carrier) AS unknown_carrier,
    count(*) FILTER (unknown_warehouse) AS unknown_warehouse,
    count(*) FILTER (true NOT IN (
        bad_ship_date, bad_delivery_date, delivery_before_ship, unknown_status, bad_weight, unknown_carrier,
        unknown_warehouse
    )) / count(*) AS clean_share
FROM defect_flags
GROUP BY warehouse_id
