SELECT region, {plans/headline_measures}
FROM gold
WHERE ship_date IS NOT NULL
GROUP BY region
