SELECT
    region AS warehouse_region,
    count(*) AS total_shipments,
    ((20 * sum(transit) + count(*)) // (2 * count(*)))::DOUBLE / 10 AS avg_days,
    row_number() OVER (ORDER BY count(*) DESC, region NULLS LAST)::INTEGER AS sort_no
FROM gold
WHERE transit IS NOT NULL
GROUP BY region
