SELECT
    date_trunc('month', landed_at)::DATE AS landed_month,
    count(*) AS rows_before,
    count(*) FILTER (kept) AS rows_kept,
    count(*) FILTER (NOT kept) AS rows_archived
FROM (
    SELECT
        landed_at,
        row_number() OVER (PARTITION BY shipment_id ORDER BY landed_at DESC, arrival_no DESC) AS recency,
        landed_at >= TIMESTAMP '2026-06-01' OR (shipment_id IS NOT NULL AND recency = 1) AS kept
    FROM raw_shipments
)
GROUP BY ALL
