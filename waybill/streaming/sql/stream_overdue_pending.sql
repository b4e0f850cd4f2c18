SELECT arrival_no, shipment_id, landed_at AS pending_at, landed_at + INTERVAL 168 HOUR AS due_at
FROM timelines
QUALIFY clean_status = 'Pending'
    AND due_at < (SELECT max(landed_at) FROM raw_shipments)
    AND (lead(landed_at) OVER (PARTITION BY shipment_id ORDER BY landed_at, arrival_no) <= due_at) IS NOT TRUE
