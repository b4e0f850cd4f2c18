SELECT shipment_id, warehouse_id, weight, median_weight, if(weight > median_weight, 'high', 'low') AS direction
FROM gold
JOIN (
    SELECT warehouse_id, list(weight ORDER BY weight)[(count(*) + 1) // 2] AS median_weight
    FROM gold WHERE weight IS NOT NULL GROUP BY warehouse_id
) USING (warehouse_id)
WHERE weight > 16 * median_weight OR weight < median_weight / 16
