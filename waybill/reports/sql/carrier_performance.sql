SELECT
    carrier_name,
    ((20 * sum(transit) + count(*)) // (2 * count(*)))::DOUBLE / 10 AS avg_days,
    row_number() OVER (ORDER BY avg_days, carrier_name NULLS LAST)::INTEGER AS sort_no
FROM gold
WHERE transit IS NOT NULL
GROUP BY carrier_name
