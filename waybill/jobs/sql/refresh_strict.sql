WITH batches AS (
    SELECT landed_at, count(*) AS n_rows, count(*) - count(shipment_id) AS null_keys, null_keys = 0 AS accepted
    FROM raw_shipments GROUP BY landed_at
),
first_accepted AS (
    SELECT min(landed_at) AS since FROM raw_shipments JOIN batches USING (landed_at) WHERE accepted GROUP BY shipment_id
)
SELECT *, (SELECT count(*) FROM first_accepted WHERE since <= landed_at) AS gold_rows FROM batches
