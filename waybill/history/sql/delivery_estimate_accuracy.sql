SELECT
    carrier_name,
    count(*) AS n_shipments,
    count(*) FILTER (delivery_date <= estimate) / count(*) AS on_time_share,
    avg(delivery_date - estimate) AS avg_days_late,
    avg(abs(delivery_date - estimate)) AS avg_days_off
FROM gold
JOIN (
    SELECT shipment_id, first(delivered_on ORDER BY landed_at, arrival_no) AS estimate
    FROM timelines
    WHERE clean_status = 'Pending' AND delivered_on >= coalesce(shipped_on, delivered_on)
    GROUP BY shipment_id
) USING (shipment_id)
WHERE status = 'Delivered' AND transit IS NOT NULL AND NOT repaired
GROUP BY carrier_name
