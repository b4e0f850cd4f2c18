WITH selected AS (
    FROM gold WHERE status = 'Delivered' AND ship_date BETWEEN '2026-02-01' AND '2026-04-30'
),
panels (panel, item, total_shipments, days, n_timed) AS (
    SELECT 'overall', NULL::VARCHAR, count(*), sum(transit), count(transit) FROM selected
    UNION ALL SELECT 'carrier', carrier_name, count(*), sum(transit), count(*)
        FROM selected WHERE transit >= 0 GROUP BY 2
    UNION ALL SELECT 'region', region, count(*), sum(transit), count(*) FROM selected WHERE transit >= 0 GROUP BY 2
)
SELECT panel, item, total_shipments, ((20 * days + n_timed) // nullif(2 * n_timed, 0))::DOUBLE / 10 AS avg_days
FROM panels
