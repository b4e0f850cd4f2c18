SELECT
    ship_date, region, status,
    count(*) AS n_shipments,
    count(delivery_date - ship_date) AS n_timed,
    coalesce(sum(delivery_date - ship_date), 0)::BIGINT AS transit_days,
    coalesce(sum(weight), 0) AS weight_kg
FROM (
    FROM cleaned_reports
    QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY is_incoming DESC, landed_at DESC, arrival_no DESC) = 1
)
LEFT JOIN warehouses USING (warehouse_id)
GROUP BY ALL
