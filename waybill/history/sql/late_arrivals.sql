SELECT
    ship_date,
    count(*) AS n_shipments,
    count(*) FILTER (first_seen - ship_date > 7) AS n_late,
    avg(first_seen - ship_date) AS avg_delay_days,
    max(first_seen - ship_date)::INTEGER AS max_delay_days
FROM gold
JOIN (SELECT shipment_id, min(landed_at)::DATE AS first_seen FROM raw_shipments GROUP BY shipment_id)
    USING (shipment_id)
WHERE ship_date IS NOT NULL
GROUP BY ship_date
