SELECT {plans/headline_measures}
FROM gold
WHERE ship_date IS NOT NULL
