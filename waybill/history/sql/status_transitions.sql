SELECT from_status, to_status, count(*) AS n_transitions, count(DISTINCT shipment_id) AS n_shipments,
    avg(stay) AS avg_hours
FROM (
    SELECT *,
        epoch(landed_at - lag(landed_at) OVER (PARTITION BY shipment_id ORDER BY landed_at, arrival_no)) / 3600 AS stay
    FROM status_moves
)
WHERE from_status IS NOT NULL
GROUP BY ALL
