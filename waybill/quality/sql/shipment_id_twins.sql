SELECT
    shipment_id, plain_id, status, count(*) OVER (PARTITION BY plain_id) AS n_spellings,
    row_number() OVER (PARTITION BY plain_id ORDER BY landed_at DESC, arrival_no DESC) = 1 AS is_latest
FROM (
    SELECT *, translate(trim(shipment_id, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS plain_id
    FROM gold
)
WHERE plain_id <> ''
QUALIFY n_spellings > 1
