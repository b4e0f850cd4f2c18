SELECT
    shipment_id,
    g.carrier_name AS old_carrier_name,
    if(c.line_no IS NULL, g.carrier_name, c.canonical_name) AS new_carrier_name,
    g.region AS old_region,
    coalesce(g.region, w.region) AS new_region
FROM gold g LEFT JOIN offered_carriers c USING (carrier_id) LEFT JOIN offered_warehouses w USING (warehouse_id)
WHERE old_carrier_name IS DISTINCT FROM new_carrier_name OR old_region IS DISTINCT FROM new_region
