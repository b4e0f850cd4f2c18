SELECT shipment_id, n_reports, ship_date, carrier_name, status, region, TIMESTAMP '2026-07-01 12:00:00' AS copied_at
FROM next_gold JOIN (SELECT shipment_id, count(*) AS n_reports FROM all_reports GROUP BY 1) USING (shipment_id)
