SELECT grouping(region) = 1 AS all_regions, region, chosen_status AS status, ship_month, {plans/headline_measures}
FROM (SELECT *, status AS chosen_status, date_trunc('month', ship_date)::DATE AS ship_month FROM gold)
WHERE ship_date IS NOT NULL
GROUP BY CUBE (region, chosen_status, ship_month)
HAVING count(*) > 0
