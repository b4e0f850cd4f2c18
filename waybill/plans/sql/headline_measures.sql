-- The seven headline measures, as a select list over gold rows.
    count(status) AS total_shipments,
    ((20 * sum(delivery_date - ship_date) + count(delivery_date - ship_date))
        // nullif(2 * count(delivery_date - ship_date), 0))::DOUBLE / 10 AS avg_days_in_transit,
    round(sum(weight::DECIMAL(38, 6)), 1)::DOUBLE AS total_weight_kg,
    count(*) FILTER (status = 'Pending') AS pending_shipments,
    count(*) FILTER (status = 'Delivered') AS delivered_shipments,
    count(*) FILTER (status IN ('Failed', 'NA')) AS failed_shipments,
    ((2000 * count(*) FILTER (status = 'Delivered') + count(*) FILTER (status <> 'Pending'))
        // nullif(2 * count(*) FILTER (status <> 'Pending'), 0))::DOUBLE / 10 AS success_rate
