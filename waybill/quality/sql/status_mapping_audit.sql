SELECT r.status AS raw_status, r.clean_status AS status, count(*) AS n_rows,
    count(DISTINCT s.shipment_id) AS n_shipments
FROM reports r LEFT JOIN shipments s USING (arrival_no)
GROUP BY r.status, r.clean_status
