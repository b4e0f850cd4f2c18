SELECT
    carrier_name,
    count(*) AS n_shipments,
    count(*) FILTER (repaired) AS n_repaired,
    count(*) FILTER (status = 'Delivered' AND NOT repaired) AS n_observed,
    avg(transit) AS reported_days,
    avg(transit) FILTER (status = 'Delivered' AND NOT repaired) AS observed_days
FROM gold
WHERE transit IS NOT NULL
GROUP BY carrier_name
