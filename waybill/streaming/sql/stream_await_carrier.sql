SELECT
    s.arrival_no, shipment_id, carrier_id,
    if(c.landed_at <= s.landed_at + INTERVAL 30 DAY, c.landed_at, NULL) AS resolved_at,
    if(resolved_at IS NULL, NULL, c.canonical_name) AS carrier_name
FROM timelines s
LEFT JOIN (
    FROM carrier_reports QUALIFY row_number() OVER (PARTITION BY carrier_id ORDER BY landed_at, arrival_no) = 1
) c USING (carrier_id)
WHERE carrier_id IS NOT NULL AND (c.landed_at <= s.landed_at) IS NOT TRUE
