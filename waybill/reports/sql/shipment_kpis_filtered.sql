SELECT {plans/headline_measures}
FROM gold
WHERE region = 'Saltmere' AND ship_date BETWEEN '2026-03-01' AND '2026-05-31'
