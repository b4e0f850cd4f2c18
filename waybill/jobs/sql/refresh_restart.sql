WITH runs (run_no, n_rows, latest_stamp) AS (
    SELECT 1, count(DISTINCT shipment_id), max(TIMESTAMP '2026-04-01') FROM timelines WHERE landed_at < '2026-04-01'
    UNION ALL SELECT 2, count(*), max(TIMESTAMP '2026-07-01') FROM shipments
),
visible AS (
    SELECT moment, unnest(['bronze', 'silver', 'gold']) AS layer, unnest(run_nos) AS run_no
    FROM (
        VALUES
            ('first_run', [1, 1, 1]), ('stop_in_silver', [1, 1, 1]),
            ('stop_before_gold', [2, 2, 1]), ('finished', [2, 2, 2])
    ) AS moments (moment, run_nos)
)
SELECT moment, layer, n_rows, latest_stamp FROM visible JOIN runs USING (run_no)
