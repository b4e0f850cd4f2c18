SELECT
    region,
    CASE
        WHEN ship_date > '2026-07-01' THEN 'future'
        WHEN ship_date >= '2026-06-29' THEN '0-2'
        WHEN ship_date >= '2026-06-24' THEN '3-7'
        WHEN ship_date >= '2026-06-01' THEN '8-30'
        WHEN ship_date < '2026-06-01' THEN '31+'
        ELSE 'unknown'
    END AS age_band,
    count(*) AS n_shipments,
    sum(weight) AS weight_kg,
    min(ship_date) AS oldest_ship_date
FROM gold
WHERE status = 'Pending'
GROUP BY region, age_band
