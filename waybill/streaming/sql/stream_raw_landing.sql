SELECT
    landed_at::DATE AS landed_date,
    count(DISTINCT arrival_no) FILTER (shipment_id IS NOT NULL) AS n_stored,
    count(DISTINCT arrival_no) FILTER (shipment_id IS NULL) AS n_rejected
FROM raw_shipments
GROUP BY ALL
