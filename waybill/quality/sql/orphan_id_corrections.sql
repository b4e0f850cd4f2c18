WITH ids (dimension, id, shipment_id) AS (
    SELECT 'carrier', carrier_id, NULL FROM carriers
    UNION ALL SELECT 'warehouse', warehouse_id, NULL FROM warehouses
    UNION ALL SELECT 'carrier', carrier_id, shipment_id FROM shipments ANTI JOIN carriers USING (carrier_id)
    UNION ALL SELECT 'warehouse', warehouse_id, shipment_id FROM shipments ANTI JOIN warehouses USING (warehouse_id)
),
forms AS (
    SELECT *, translate(trim(id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS form FROM ids
)
SELECT dimension, orphan.id AS reported_id, min(listed.id) AS listed_id, count(*) AS n_shipments
FROM forms AS orphan JOIN forms AS listed USING (dimension, form)
WHERE orphan.shipment_id IS NOT NULL AND listed.shipment_id IS NULL
GROUP BY dimension, orphan.id
HAVING count(DISTINCT listed.id) = 1
