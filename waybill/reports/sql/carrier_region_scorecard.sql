SELECT
    region, carrier_name,
    count(*) AS n_shipments,
    count(*) / sum(count(*)) OVER (PARTITION BY region) AS volume_share,
    sum(transit)::DOUBLE / count(transit) AS avg_days,
    100 * avg((status = 'Delivered')::INTEGER) FILTER (status <> 'Pending') AS success_rate,
    if(avg_days IS NULL, NULL, rank() OVER (PARTITION BY region ORDER BY avg_days NULLS LAST))::INTEGER AS speed_rank
FROM gold
WHERE region IS NOT NULL AND carrier_name IS NOT NULL
GROUP BY region, carrier_name
