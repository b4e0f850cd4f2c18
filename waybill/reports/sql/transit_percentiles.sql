SELECT
    carrier_name,
    len(days) AS n_shipments,
    days[(50 * len(days) + 99) // 100] AS p50_days,
    days[(90 * len(days) + 99) // 100] AS p90_days,
    days[(99 * len(days) + 99) // 100] AS p99_days,
    days[-1] AS max_days
FROM (
    SELECT carrier_name, list(transit::INTEGER ORDER BY transit) AS days
    FROM gold WHERE status = 'Delivered' AND transit IS NOT NULL GROUP BY carrier_name
)
