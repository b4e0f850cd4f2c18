WITH weeks AS (
    SELECT carrier_name, date_trunc('week', ship_date)::DATE AS week_start, count(*) AS n, sum(transit) AS days
    FROM gold WHERE status = 'Delivered' AND transit IS NOT NULL GROUP BY ALL
)
SELECT
    w.carrier_name, w.week_start,
    w.n AS n_shipments,
    w.days / w.n AS avg_days,
    sum(b.days) / sum(b.n) AS baseline_days,
    coalesce(4 * w.days * sum(b.n) > 5 * sum(b.days) * w.n, false) AS slowed
FROM weeks w
LEFT JOIN weeks b ON b.carrier_name IS NOT DISTINCT FROM w.carrier_name AND w.week_start - b.week_start BETWEEN 1 AND 28
GROUP BY w.carrier_name, w.week_start, w.n, w.days
